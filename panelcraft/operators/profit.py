"""Profit of contacting customers in score order.

Contacting a customer who then leaves in two months ('BAJA+2') earns the hit
payoff; contacting anyone else costs the contact. The curve is the running
profit when the top n customers by score are contacted; its peak gives the
cut-off and the plateau (the curve's mean around the peak) gives a figure less
sensitive to the exact cut-off. Every operator takes group columns (run,
month, seed, subset, ...), so many evaluations share one plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcraft import columns as C
from panelcraft.functions.hashing import seeded_uniform
from panelcraft.operators.ordering import BROADCAST_OFFSETS, ordered_positions
from panelcraft.session import checkpoint_dir

HIT_PAYOFF = 780000  # profit of contacting a customer who is about to leave
MISS_PAYOFF = -20000  # cost of contacting anyone else
BREAK_EVEN = 0.025  # probability at which a contact pays for itself
PLATEAU_HALF_WIDTH = 500


def payoff(cls=C.CLASS, hit: int = HIT_PAYOFF, miss: int = MISS_PAYOFF, null_payoff: bool = False) -> Column:
    c = F.col(cls) if isinstance(cls, str) else cls
    value = F.when(c == C.LEAVES_IN_TWO, F.lit(hit)).otherwise(F.lit(miss))
    if null_payoff:
        value = F.when(c.isNotNull(), value)
    return value.cast("long")


def score_order(score: str = "score", entity: str = C.ENTITY) -> list[Column]:
    """Score descending, ties by entity ascending."""
    return [F.col(score).desc(), F.col(entity).asc()]


def profit_curve(scored: DataFrame, group_cols, score: str = "score", entity: str = C.ENTITY,
                 payoff_col: str = "payoff") -> DataFrame:
    """Add ``position`` (0-based in score order) and ``cum_profit`` per group."""
    out = ordered_positions(scored, group_cols, score_order(score, entity), sum_cols=[payoff_col])
    return out.withColumnRenamed(f"cum_{payoff_col}", "cum_profit")


def profit_summary(curve: DataFrame, group_cols, score: str = "score",
                   half_width: int = PLATEAU_HALF_WIDTH) -> DataFrame:
    """Per group: n_scored, best_index (first position of the peak), best_k, threshold
    (score at the peak), max_profit and plateau_profit (mean of the curve over
    positions best_index - half_width .. best_index + half_width - 1 that exist)."""
    group_cols = list(group_cols)
    peak = curve.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n_scored"),
        F.max(F.struct(F.col("cum_profit"), (-F.col("position")).alias("neg_pos"), F.col(score))).alias("_peak"),
    ).select(
        *group_cols,
        "n_scored",
        (-F.col("_peak.neg_pos")).cast("long").alias("best_index"),
        F.col(f"_peak.{score}").cast("double").alias("threshold"),
        F.col("_peak.cum_profit").cast("double").alias("max_profit"),
    )
    # One row per group. Where they are few, they go to the curve, and its rows stay in place.
    checkpoint_dir(curve.sparkSession)
    peak = peak.checkpoint()
    best = peak.select(*group_cols, "best_index")
    band = curve.join(F.broadcast(best) if best.count() <= BROADCAST_OFFSETS else best, group_cols).where(
        (F.col("position") >= F.col("best_index") - half_width)
        & (F.col("position") < F.col("best_index") + half_width)
    ).groupBy(*group_cols).agg(F.avg("cum_profit").alias("plateau_profit"))
    return peak.join(band, group_cols).select(
        *group_cols,
        "n_scored",
        "best_index",
        (F.col("best_index") + 1).cast("long").alias("best_k"),
        "threshold",
        "max_profit",
        F.col("plateau_profit").cast("double"),
    )


def seed_cutoffs(stats: DataFrame, mean_scores: DataFrame, period: str = C.PERIOD) -> DataFrame:
    """Two contact sizes per month and what each earns: the mean of the seeds' own peaks, rounded down,
    and the peak of the seed-mean score.

    ``stats`` has best_k by month and seed, with seed = -1 for the seed mean, whose labelled scores are
    ``mean_scores``. Both profits come from contacting customers in the order of these scores.
    """
    own = F.col("seed") != -1
    checkpoint_dir(stats.sparkSession)
    cut = stats.groupBy(period).agg(
        F.transform(F.array_sort(F.collect_list(F.when(own, F.struct("seed", "best_k")))), lambda s: s["best_k"]).alias("seed_best_k"),
        F.avg(F.when(own, F.col("best_k"))).alias("cutoff_mean"),
        F.max(F.when(~own, F.col("best_k"))).alias("k_blend"),
    ).withColumn("k_seed_mean", F.floor("cutoff_mean")).checkpoint()
    sizes = cut.select(period, "k_seed_mean", "k_blend")
    curve = profit_curve(mean_scores.withColumn("payoff", payoff()), [period])

    def profit_of(size: str) -> Column:
        return F.max(F.when(F.col("position") + 1 == F.col(size), F.col("cum_profit"))).cast("double")

    profits = curve.join(F.broadcast(sizes) if sizes.count() <= BROADCAST_OFFSETS else sizes, period).groupBy(period).agg(
        profit_of("k_seed_mean").alias("profit_seed_mean"), profit_of("k_blend").alias("profit_blend"))
    return cut.join(profits, period).select(
        period, "seed_best_k", "cutoff_mean", "k_seed_mean", "k_blend", "profit_seed_mean", "profit_blend")


def evaluate_runs(scored: DataFrame, group_cols, score: str = "score", entity: str = C.ENTITY,
                  cls: str = C.CLASS, half_width: int = PLATEAU_HALF_WIDTH) -> DataFrame:
    """Profit summary of labelled scores, one row per group, as ``profit_summary`` gives it for the whole curve.

    The curve rises only at customers who leave in two months and falls by the same amount at all others. Their
    places and the group's size therefore tell the whole curve, and only their rows go on once all have been ordered.
    """
    group_cols, rise = list(group_cols), HIT_PAYOFF - MISS_PAYOFF
    leaves = F.when(F.col(cls) == C.LEAVES_IN_TWO, 1).otherwise(0).alias("_hits")
    placed = ordered_positions(scored.select(*group_cols, entity, score, leaves), group_cols, score_order(score, entity), size_col="n_scored")
    # The peak lies at a leaver or, where none makes up for the contacts before, at the first customer.
    steps = ordered_positions(placed.where("_hits = 1 OR position = 0"), group_cols, ["position"], sum_cols=["_hits"], position_col="_step")
    profit = MISS_PAYOFF * (F.col("position") + 1) + rise * F.col("cum__hits")
    peak = steps.groupBy(*group_cols).agg(
        F.max("n_scored").alias("n_scored"), F.max(F.struct(profit.alias("profit"), (-F.col("position")).alias("neg_pos"), F.col(score))).alias("_peak"),
    ).select(*group_cols, "n_scored", (-F.col("_peak.neg_pos")).alias("best_index"), F.col(f"_peak.{score}").cast("double").alias("threshold"),
             F.col("_peak.profit").cast("double").alias("max_profit"))
    # One row per group. Where they are few, they go to the steps.
    checkpoint_dir(scored.sparkSession)
    peak = peak.checkpoint()
    first = F.greatest(F.col("best_index") - half_width, F.lit(0))
    last = F.least(F.col("best_index") + half_width, F.col("n_scored")) - 1
    band = peak.select(*group_cols, first.alias("_first"), last.alias("_last")).where("_first <= _last")
    # A leaver raises the curve from its own place to the end of the band.
    raised = F.greatest(F.col("_last") + 1 - F.greatest("position", "_first"), F.lit(0)) * F.col("_hits")
    width = F.col("_last") - F.col("_first") + 1
    plateau = steps.join(F.broadcast(band) if band.count() <= BROADCAST_OFFSETS else band, group_cols).groupBy(
        *group_cols, "_first", "_last").agg(F.sum(raised).alias("_raised")).select(
        *group_cols, ((rise * F.col("_raised") + MISS_PAYOFF * F.expr("(_first + _last + 2) * (_last - _first + 1) DIV 2")) / width).alias("plateau_profit"))
    return peak.join(plateau, group_cols).select(
        *group_cols, "n_scored", "best_index", (F.col("best_index") + 1).alias("best_k"), "threshold", "max_profit", "plateau_profit")


def profit_at_threshold(scored: DataFrame, group_cols, score: str = "score", cls: str = C.CLASS,
                        threshold: float = BREAK_EVEN, prop: float = 1.0) -> DataFrame:
    """Payoff of rows whose score reaches ``threshold``, divided by the sampled fraction ``prop``."""
    hit = F.col(score) >= threshold
    return scored.groupBy(*group_cols).agg(
        F.count_if(hit).alias("n_contacted"),
        (F.coalesce(F.sum(F.when(hit, payoff(cls))), F.lit(0)) / F.lit(prop)).cast("double").alias("profit"),
    )


def profit_at_k(scored: DataFrame, group_cols, k: int, score: str = "score", entity: str = C.ENTITY,
                cls: str = C.CLASS, prop: float = 1.0) -> DataFrame:
    """Payoff of the top ``int(k * prop)`` rows in score order, divided by ``prop``."""
    limit = int(k * prop)
    ranked = ordered_positions(scored.withColumn("payoff", payoff(cls)), group_cols, score_order(score, entity))
    top = F.col("position") < limit
    return ranked.groupBy(*group_cols).agg(
        F.count_if(top).alias("n_contacted"),
        (F.coalesce(F.sum(F.when(top, F.col("payoff"))), F.lit(0)) / F.lit(prop)).cast("double").alias("profit"),
    )


def resampled_profit(scored: DataFrame, group_cols, n_splits: int = 50, seed: int = 0,
                     score: str = "score", entity: str = C.ENTITY, cls: str = C.CLASS,
                     threshold: float = BREAK_EVEN, public_share: float = 0.3) -> DataFrame:
    """Profit stability under repeated class-stratified public/private splits.

    Each split draws, per class, round(public_share * class size) rows into
    'public' by a seeded hash of (split, group, entity); each side's payoff of
    rows scoring at least ``threshold`` is rescaled by its share.
    """
    group_cols = list(group_cols)
    split = F.explode(F.sequence(F.lit(1), F.lit(n_splits))).alias("split")
    rows = scored.select(*group_cols, entity, score, cls, split)
    rows = rows.withColumn("_u", seeded_uniform(seed, "split", *group_cols, entity))
    strata = group_cols + ["split", cls]
    ranked = ordered_positions(rows, strata, [F.col("_u").asc(), F.col(entity).asc()], size_col="_size")
    public = F.col("position") < F.round(F.col("_size") * public_share)
    side = F.when(public, F.lit("public")).otherwise(F.lit("private"))
    share = F.when(public, F.lit(public_share)).otherwise(F.lit(1.0 - public_share))
    gain = F.when(F.col(score) >= threshold, payoff(cls)).otherwise(F.lit(0))
    per_side = ranked.select(*group_cols, "split", side.alias("tipo"), gain.alias("_gain"), share.alias("_share"))
    tipos = F.explode(F.array(F.lit("public"), F.lit("private"))).alias("tipo")
    grid = scored.select(*group_cols).distinct().select(*group_cols, F.explode(F.sequence(F.lit(1), F.lit(n_splits))).alias("split")).select("*", tipos)
    sums = per_side.groupBy(*group_cols, "split", "tipo").agg(F.sum("_gain").alias("_g"))
    out = grid.join(sums, group_cols + ["split", "tipo"], "left")
    divisor = F.when(F.col("tipo") == "public", F.lit(public_share)).otherwise(F.lit(1.0 - public_share))
    return out.select(*group_cols, F.col("split").cast("int"), "tipo",
                      (F.coalesce(F.col("_g"), F.lit(0)) / divisor).cast("double").alias("ganancia"))


def flag_top_k(scored: DataFrame, k: int, group_cols=(), score: str = "score", entity: str = C.ENTITY) -> DataFrame:
    """Every row with ``rank`` (1-based in score order) and ``predicted`` = 1 for the top k."""
    ranked = ordered_positions(scored, list(group_cols), score_order(score, entity))
    return ranked.withColumn("rank", F.col("position") + 1).withColumn(
        "predicted", F.when(F.col("rank") <= k, 1).otherwise(0).cast("int")
    ).drop("position")


def histogram_bins(value: Column, low: Column, high: Column, bins: int = 20) -> Column:
    """Equal-width bin 1..bins of value in [low, high]; the maximum lands in the last bin."""
    width = high - low
    raw = F.floor(F.lit(bins) * (value - low) / F.when(width != 0, width)) + 1
    return F.when(width == 0, F.lit(1)).otherwise(F.least(raw, F.lit(bins))).cast("int")
