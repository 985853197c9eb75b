"""Score files written by experiment runs, as one long table.

Run names arrive with stray case and spaces, some files were appended twice,
and a few scores are null. Normalising gives one score per
(run, month, customer); if a key still carries different scores the highest
is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcraft import columns as C
from panelcraft.sources.schema import SCORES_SCHEMA

RUN = "experiment"


def normalize_run_name(c="experiment"):
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(F.trim(col))


def normalize_scores(raw: DataFrame, score_col: str = "predicted", out_col: str = "score") -> DataFrame:
    """(experiment, foto_mes, numero_de_cliente, score) with names normalised, nulls and repeats dropped."""
    return (
        raw.where(F.col(score_col).isNotNull())
        .select(normalize_run_name(RUN).alias(RUN), C.PERIOD, C.ENTITY, F.col(score_col).alias(out_col))
        .groupBy(RUN, C.PERIOD, C.ENTITY)
        .agg(F.max(out_col).alias(out_col))
    )


def read_score_files(spark: SparkSession, paths: dict[str, str], fmt: str = "csv") -> DataFrame:
    """Score files of several runs, one per run, into the long table.

    Each file holds the customer id and a 'Predicted' (or 'predicted') column;
    any other layout is an error.
    """
    frames = []
    for run, path in paths.items():
        df = spark.read.option("header", True).option("inferSchema", False).format(fmt).load(path)
        lower = {c.lower(): c for c in df.columns}
        if "predicted" not in lower or C.ENTITY not in lower:
            raise ValueError(f"score file for {run!r} lacks {C.ENTITY} or Predicted: {df.columns}")
        period = F.col(lower[C.PERIOD]).cast("int") if C.PERIOD in lower else F.lit(None).cast("int")
        frames.append(df.select(
            F.lit(run).alias(RUN), period.alias(C.PERIOD),
            F.col(lower[C.ENTITY]).cast("long").alias(C.ENTITY),
            F.col(lower["predicted"]).cast("double").alias("predicted"),
        ))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.select(*SCORES_SCHEMA.fieldNames())


def write_scores(scores: DataFrame, path: str, partition_cols=(RUN, C.PERIOD)) -> None:
    """Scores as Parquet partitioned by run and month."""
    scores.write.mode("overwrite").partitionBy(*partition_cols).parquet(path)


def write_score_csv(scores: DataFrame, path: str, score_col: str = "score") -> None:
    """One month's (numero_de_cliente, Predicted) file with a header."""
    scores.select(C.ENTITY, F.col(score_col).alias("Predicted")).write.mode("overwrite").option(
        "header", True).csv(path)
