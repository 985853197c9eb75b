"""Profit evaluation of stored experiment runs on the test months."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcraft import columns as C
from panelcraft.operators import profit as R
from panelcraft.plans import common
from panelcraft.sources.scores import RUN

RUN_MONTH = (RUN, C.PERIOD)


def run_profit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peak profit, cut-off, threshold and plateau of every run on every test month."""
    return R.evaluate_runs(common.scored_with_labels(spark, data_dir), RUN_MONTH)


def profit_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """The running profit of every run and test month, one row per scored customer."""
    scored = common.scored_with_labels(spark, data_dir).withColumn("payoff", R.payoff())
    curve = R.profit_curve(scored, RUN_MONTH)
    return curve.select(RUN, C.PERIOD, "position", C.ENTITY, "score", C.CLASS, "payoff",
                        F.col("cum_profit").cast("long"))


def profit_at_threshold(spark: SparkSession, data_dir: str, threshold: float = R.BREAK_EVEN,
                        prop: float = 1.0) -> DataFrame:
    """Profit when every customer scoring at least the break-even probability is contacted."""
    return R.profit_at_threshold(common.scored_with_labels(spark, data_dir), RUN_MONTH, threshold=threshold, prop=prop)


def profit_at_k(spark: SparkSession, data_dir: str, k: int = 11500, prop: float = 1.0) -> DataFrame:
    """Profit when a fixed number of top-scored customers is contacted."""
    return R.profit_at_k(common.scored_with_labels(spark, data_dir), RUN_MONTH, k, prop=prop)


def resampled_profit(spark: SparkSession, data_dir: str, n_splits: int = 50, seed: int = 17) -> DataFrame:
    """Profit of each run under repeated stratified 30/70 splits of each test month."""
    return R.resampled_profit(common.scored_with_labels(spark, data_dir), RUN_MONTH, n_splits=n_splits, seed=seed)


def run_stability(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Each run's plateau-profit rank and 20-bin histogram bin within its test month."""
    summary = run_profit_summary(spark, data_dir).select(C.PERIOD, RUN, "plateau_profit")
    return stability_of(summary, bins)


def stability_of(summary: DataFrame, bins: int = 20, group: str = C.PERIOD, item: str = RUN) -> DataFrame:
    # One row per run and month: the window holds a month's runs, a handful of rows.
    w = Window.partitionBy(group)
    rank = F.row_number().over(Window.partitionBy(group).orderBy(F.col("plateau_profit").desc(), F.col(item).asc()))
    lo, hi = F.min("plateau_profit").over(w), F.max("plateau_profit").over(w)
    return summary.select(group, item, "plateau_profit", rank.cast("int").alias("rank"),
                          R.histogram_bins(F.col("plateau_profit"), lo, hi, bins).alias("bin"))


def churn_profit_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the panel, score each customer-month by its fall in quarterly transactions
    against the previous row, and report profit statistics per month."""
    lab = common.labelled_panel(spark, data_dir)
    w = Window.partitionBy(C.ENTITY).orderBy(C.PERIOD)
    fall = F.lag("ctrx_quarter", 1).over(w) - F.col("ctrx_quarter")
    scored = lab.select(C.ENTITY, C.PERIOD, C.CLASS, F.coalesce(fall, F.lit(0)).cast("double").alias("score"))
    scored = scored.where(F.col(C.CLASS).isNotNull())
    return R.evaluate_runs(scored, [C.PERIOD])


# Reference SQL (DuckDB) for the run evaluations.
_RUN_BASE = "WITH " + common.PANEL_SQL + "," + common.LABELS_SQL + "," + common.SCORES_SQL

RUN_PROFIT_SUMMARY_SQL = _RUN_BASE + "," + common.CURVE_SQL + "," + common.SUMMARY_SQL + """
SELECT * FROM summary"""

PROFIT_CURVE_SQL = _RUN_BASE + "," + common.CURVE_SQL + """
SELECT experiment, foto_mes, position, numero_de_cliente, score, clase_ternaria, payoff, cum_profit FROM curve"""

PROFIT_AT_THRESHOLD_SQL = _RUN_BASE + """
SELECT experiment, foto_mes, count(*) FILTER (WHERE score >= 0.025)::BIGINT AS n_contacted,
       coalesce(sum(payoff) FILTER (WHERE score >= 0.025), 0)::DOUBLE / 1.0 AS profit
FROM scored GROUP BY ALL"""

PROFIT_AT_K_SQL = _RUN_BASE + "," + common.CURVE_SQL + """
SELECT experiment, foto_mes, count(*) FILTER (WHERE position < 11500)::BIGINT AS n_contacted,
       coalesce(sum(payoff) FILTER (WHERE position < 11500), 0)::DOUBLE AS profit
FROM curve GROUP BY ALL"""

RUN_STABILITY_SQL = RUN_PROFIT_SUMMARY_SQL.replace("SELECT * FROM summary", """,
st AS (SELECT foto_mes, experiment, plateau_profit,
              min(plateau_profit) OVER (PARTITION BY foto_mes) AS lo, max(plateau_profit) OVER (PARTITION BY foto_mes) AS hi
       FROM summary)
SELECT foto_mes, experiment, plateau_profit,
       (row_number() OVER (PARTITION BY foto_mes ORDER BY plateau_profit DESC, experiment ASC))::INTEGER AS rank,
       (CASE WHEN hi = lo THEN 1 ELSE least(floor(20 * (plateau_profit - lo) / (hi - lo)) + 1, 20) END)::INTEGER AS bin
FROM st""")

CHURN_PROFIT_SLICE_SQL = "WITH " + common.PANEL_SQL + "," + common.LABELS_SQL + """,
s AS (
  SELECT p.numero_de_cliente, 'slice' AS experiment, p.foto_mes, l.clase_ternaria,
         coalesce(lag(p.ctrx_quarter) OVER (PARTITION BY p.numero_de_cliente ORDER BY p.foto_mes) - p.ctrx_quarter, 0)::DOUBLE AS score
  FROM panel p JOIN labelled l USING (numero_de_cliente, foto_mes)),
scored AS (
  SELECT *, (CASE WHEN clase_ternaria = 'BAJA+2' THEN 780000 ELSE -20000 END)::BIGINT AS payoff
  FROM s WHERE clase_ternaria IS NOT NULL),""" + common.CURVE_SQL + "," + common.SUMMARY_SQL + """
SELECT foto_mes, n_scored, best_index, best_k, threshold, max_profit, plateau_profit FROM summary"""
