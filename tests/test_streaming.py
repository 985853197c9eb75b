"""Streaming ingest: files landing one after another, a restart in between, a file landing twice."""

import os
import shutil

from pyspark.sql import functions as F
from panelcraft.plans import common
from panelcraft.streaming import scores


def _land(src_dir, landing, name):
    os.makedirs(landing, exist_ok=True)
    shutil.copy(os.path.join(src_dir, f"{name}.parquet"), os.path.join(landing, f"{name}.parquet"))


def test_score_file_appended_twice_changes_nothing(spark, odd_dir, scratch_dir):
    landing = os.path.join(scratch_dir, "scores")
    os.makedirs(landing)
    src = os.path.join(odd_dir, "model_scores.parquet")
    shutil.copy(src, os.path.join(landing, "a.parquet"))
    run_dir = os.path.join(scratch_dir, "run")
    scores.ScoreIngest(spark, run_dir).run(landing)
    shutil.copy(src, os.path.join(landing, "b.parquet"))  # the same file lands again
    job = scores.ScoreIngest(spark, run_dir).run(landing)
    want = common.scores(spark, odd_dir).withColumnRenamed("score", "predicted")
    got = job.scores()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    nulls = job.null_counts().agg(F.sum("n_null_scores")).first()[0] or 0
    raw_nulls = spark.read.parquet(src).where(F.col("predicted").isNull()).select(
        F.lower(F.trim("experiment")), "foto_mes", "numero_de_cliente").distinct().count()
    assert nulls == raw_nulls
