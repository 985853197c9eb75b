"""Ensemble queries over the stored experiment runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcraft import columns as C
from panelcraft.operators import ensemble as EN
from panelcraft.operators import profit as R
from panelcraft.operators.ordering import ordered_positions
from panelcraft.plans import common
from panelcraft.session import checkpoint_dir
from panelcraft.sources.panel import write_id_list, write_report_csv
from panelcraft.sources.scores import RUN

DEFAULT_BLEND = ("g02_lag6", "g03_lag12", "g07_long", "g09_ratio")
LEADERBOARD_SIZE = 40


def run_names(scores: DataFrame) -> list[str]:
    """The distinct normalised run names, ascending (a small list: one entry per run)."""
    return sorted(r[0] for r in scores.select(RUN).distinct().collect())


def ensemble_search(spark: SparkSession, data_dir: str, members=None) -> DataFrame:
    """Every non-empty subset of runs, blended by mean score, evaluated on each test month."""
    scored = common.scored_with_labels(spark, data_dir)
    members = list(members) if members else run_names(common.scores(spark, data_dir))
    gathered = EN.gather_scores(scored, [C.PERIOD, C.ENTITY, C.CLASS])
    blended = EN.blend(gathered, members, [C.PERIOD, C.ENTITY, C.CLASS])
    summary = R.evaluate_runs(blended.select("mask", C.PERIOD, C.ENTITY, C.CLASS, "score"), ["mask", C.PERIOD])
    return summary.join(EN.subset_table(spark, members), "mask").select(
        "subset_id", C.PERIOD, "members", F.col("n_members").cast("int"), "n_scored", "best_index", "best_k",
        "threshold", "max_profit", "plateau_profit")


def subset_leaderboard(results: DataFrame, rank_month: int = 202107, top: int = LEADERBOARD_SIZE) -> DataFrame:
    """One row per subset with plateau profit per test month, ordered by ``rank_month``, and
    each subset's rank in every month; rows in the top ``top`` of any month."""
    months = sorted(r[0] for r in results.select(C.PERIOD).distinct().collect())
    wide = results.groupBy("subset_id", "members").pivot(C.PERIOD, months).agg(F.first("plateau_profit"))
    for m in months:
        wide = wide.withColumn(f"rank_{m}", F.row_number().over(
            Window.orderBy(F.col(str(m)).desc_nulls_last(), F.col("subset_id"))))
    keep = None
    for m in months:
        cond = F.col(f"rank_{m}") <= top
        keep = cond if keep is None else keep | cond
    return wide.where(keep).orderBy(F.col(str(rank_month)).desc_nulls_last(), "subset_id")


def best_subsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The subsets of stored runs whose blends lead in any test month, with their plateau profit and rank per month."""
    checkpoint_dir(spark)
    return subset_leaderboard(ensemble_search(spark, data_dir).checkpoint())


def ensemble_search_job(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the subset results table and the leaderboard."""
    out_dir = out_dir.rstrip("/")
    ensemble_search(spark, data_dir).write.mode("overwrite").parquet(f"{out_dir}/results")
    results = spark.read.parquet(f"{out_dir}/results")
    write_report_csv(subset_leaderboard(results).withColumn("members", F.concat_ws(",", "members")), f"{out_dir}/leaderboard")


def ensemble_contact_lists(spark: SparkSession, data_dir: str, k: int = 11500, month: int = common.PREDICT_MONTH,
                           members=None) -> DataFrame:
    """For every subset of runs, the top k customers of the month to predict by mean score
    and by majority vote (each run votes for its own top k)."""
    all_scores = common.scores(spark, data_dir)
    members = list(members) if members else run_names(all_scores)
    month_scores = all_scores.where(F.col(C.PERIOD) == month)
    flagged = ordered_positions(month_scores, [RUN], R.score_order("score")).withColumn(
        "flag", F.when(F.col("position") < k, 1).otherwise(0))
    gathered = EN.gather_scores(flagged, [C.ENTITY], ("score", "flag"))
    # A bit for each run that votes for the customer, so that a subset's votes are the bits it shares with the mask.
    voters = F.aggregate(F.transform(EN.member_values(F.array(*[F.lit(m) for m in members]), "flag"),
                                     lambda flag, i: F.when(flag == 1, F.pow(F.lit(2), i).cast("long")).otherwise(0)),
                         F.lit(0).cast("long"), lambda total, x: total + x)
    blended = EN.blend(gathered.withColumn("_voters", voters), members, [C.ENTITY, "_voters"])
    votes = F.bit_count(F.col("mask").bitwiseAND(F.col("_voters")))
    voted = blended.select(
        "mask", C.ENTITY, F.col("score").alias("mean_score"),
        F.when(votes >= F.col("n_members") / 2, 1).otherwise(0).cast("int").alias("vote"),
        F.explode(F.array(F.lit(False), F.lit(True))).alias("_by_vote"),
    )
    key = F.when(F.col("_by_vote"), F.col("vote")).otherwise(F.lit(0))
    ranked = ordered_positions(voted.withColumn("_key", key), ["mask", "_by_vote"],
                               [F.col("_key").desc(), F.col("mean_score").desc(), F.col(C.ENTITY).asc()])
    method = F.when(F.col("_by_vote"), "vote").otherwise("mean").alias("method")
    return ranked.where(F.col("position") < k).join(EN.subset_table(spark, members), "mask").select(
        "subset_id", method, C.ENTITY, (F.col("position") + 1).alias("rank"), "mean_score", "vote")


def write_contact_lists(lists: DataFrame, out_dir: str) -> None:
    """One id-only file set per subset and method, in rank order, under subset_id=/method= folders."""
    lists.repartition("subset_id", "method").sortWithinPartitions("subset_id", "method", "rank").select(
        "subset_id", "method", C.ENTITY).write.mode("overwrite").partitionBy("subset_id", "method").option(
        "header", False).csv(out_dir)


def fixed_blend(spark: SparkSession, data_dir: str, members=DEFAULT_BLEND) -> DataFrame:
    """Mean score of a fixed list of runs for every scored month, with the outcome attached."""
    scores = common.scores(spark, data_dir)
    blended = EN.fixed_blend(scores, list(members))
    score_months = [r[0] for r in scores.select(C.PERIOD).distinct().collect()]
    labels = common.labels_of(spark, data_dir, score_months)
    out = blended.join(labels, [C.ENTITY, C.PERIOD], "left")
    return out.select(C.PERIOD, C.ENTITY, "score", C.CLASS, R.payoff(C.CLASS, null_payoff=True).alias("payoff"))


def fixed_blend_job(spark: SparkSession, data_dir: str, out_dir: str, members=DEFAULT_BLEND) -> DataFrame:
    """Write the blended scores by month and return the blend's profit statistics per test month."""
    out_dir = out_dir.rstrip("/")
    fixed_blend(spark, data_dir, members).write.mode("overwrite").partitionBy(C.PERIOD).parquet(f"{out_dir}/scores")
    written = spark.read.parquet(f"{out_dir}/scores").where(F.col(C.CLASS).isNotNull())
    stats = R.evaluate_runs(written, [C.PERIOD])
    stats.write.mode("overwrite").parquet(f"{out_dir}/profit")
    return stats
