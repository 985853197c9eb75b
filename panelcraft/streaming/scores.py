"""Experiment score files as a stream into one long score table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcraft import columns as C
from panelcraft.sources.schema import SCORES_SCHEMA
from panelcraft.sources.scores import RUN, normalize_run_name
from panelcraft.streaming import changelog as CL

KEYS = [RUN, C.PERIOD, C.ENTITY]


class ScoreIngest:
    def __init__(self, spark: SparkSession, run_dir: str):
        self.spark = spark
        self.run_dir = run_dir.rstrip("/")
        self.scores_log = f"{self.run_dir}/scores"
        self.nulls_log = f"{self.run_dir}/null_scores"

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        named = batch.withColumn(RUN, normalize_run_name(RUN))
        good = named.where(F.col("predicted").isNotNull()).groupBy(*KEYS).agg(F.max("predicted").alias("predicted"))
        CL.write_batch(good, self.scores_log, batch_id)
        # Null scores are counted per run and month once per distinct customer, so a file
        # appended twice does not count twice.
        nulls = named.where(F.col("predicted").isNull()).select(*KEYS).distinct()
        CL.write_batch(nulls, self.nulls_log, batch_id)

    def run(self, path: str, files_per_batch: int = 1) -> "ScoreIngest":
        stream = self.spark.readStream.schema(SCORES_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(path)
        CL.run_available(stream, self.handle, f"{self.run_dir}/_checkpoint")
        return self

    def scores(self) -> DataFrame:
        log = self.spark.read.parquet(self.scores_log).drop(CL.BATCH)
        return log.groupBy(*KEYS).agg(F.max("predicted").alias("predicted"))

    def null_counts(self) -> DataFrame:
        log = self.spark.read.parquet(self.nulls_log).drop(CL.BATCH).distinct()
        return log.groupBy(RUN, C.PERIOD).agg(F.count(F.lit(1)).alias("n_null_scores"))


def score_files_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """One score per run, month and customer from the stream of score files."""
    job = ScoreIngest(spark, CL.new_run_dir(spark, "scores")).run(f"{data_dir.rstrip('/')}/{{model_scores}}.parquet")
    return job.scores().select(*KEYS, "predicted")
