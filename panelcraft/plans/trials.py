"""Tuning-history queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcraft.operators import trials as TR
from panelcraft.operators.search import next_trials as next_proposals
from panelcraft.sources.panel import read_table


def resume_trial_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per trial of an interrupted tuning history, what to rerun and the next number."""
    plan = TR.resume_plan(read_table(spark, data_dir, "tuning_trials"))
    return plan.select("study", "trial_number", "state", "ganancia_media_meseta", "cliente_optimo", "params",
                       "next_trial_number", "rerun")


def top_trials(spark: SparkSession, data_dir: str, n: int = 1) -> DataFrame:
    """The best n finished trials per study with parameters and tree count."""
    top = TR.top_trials(read_table(spark, data_dir, "tuning_trials"), n)
    return top.select("study", "rank", "trial_number", "ganancia_media_meseta", "ganancia_max", "params",
                      "best_iter_trial", F.col("configuracion.modelo").alias("modelo"))


def next_trials(spark: SparkSession, data_dir: str, n: int = 10, seed: int = 0) -> DataFrame:
    """The next parameter sets of every study, learned from the profit of its earlier trials."""
    return next_proposals(read_table(spark, data_dir, "tuning_trials"), n, seed)


# Reference SQL (DuckDB) for the trial-history queries.
_KEPT_SQL = """
WITH d AS (SELECT DISTINCT * FROM tuning_trials),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY study, trial_number ORDER BY
      (state = 'COMPLETE') DESC,
      CASE WHEN state = 'COMPLETE' THEN coalesce(ganancia_media_meseta, '-inf'::DOUBLE) END DESC NULLS LAST,
      datetime_start DESC, state ASC) AS rn
  FROM d),
kept AS (SELECT * FROM ranked WHERE rn = 1)"""

RESUME_TRIAL_HISTORY_SQL = _KEPT_SQL + """
SELECT study, trial_number, state, ganancia_media_meseta, cliente_optimo, params,
       (max(trial_number) OVER (PARTITION BY study) + 1)::INTEGER AS next_trial_number, state = 'RUNNING' AS rerun
FROM kept"""

TOP_TRIALS_SQL = _KEPT_SQL + """,
done AS (SELECT *, row_number() OVER (PARTITION BY study ORDER BY ganancia_media_meseta DESC, trial_number ASC) AS r
         FROM kept WHERE state = 'COMPLETE' AND ganancia_media_meseta IS NOT NULL)
SELECT study, r::INTEGER AS rank, trial_number, ganancia_media_meseta, ganancia_max, params, best_iter_trial,
       configuracion.modelo AS modelo
FROM done WHERE r <= 1"""
