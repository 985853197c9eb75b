"""Spark session settings suited to wide panels.

The panel is 153 columns wide and feature tables reach a few thousand, so the
defaults that matter are: adaptive execution (runtime coalescing and skew
splitting), a codegen field limit high enough that the vectorised Parquet
reader stays on for the raw extract, UTC session time, and no web UI.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.codegen.maxFields": "400",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.scheduler.mode": "FAIR",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(app_name: str = "panelcraft", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create or fetch a session with the library's defaults; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULTS, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; jobs that cut lineage write there.

    Where it is not set, a folder in the session's warehouse serves, which executors share as well.
    """
    context = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    path = path or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
    if not context.getCheckpointDir():
        context.setCheckpointDir(path)
    return path.rstrip("/")


def light_broadcasts(spark: SparkSession) -> None:
    """Let a broadcast take a buffer of 256 KB in Spark's driver instead of 4 MB, unless the session sets a size.

    Every stage broadcasts its code, a few KB, and a model fit runs hundreds of stages: their buffers fill the driver's memory.
    """
    spark.sparkContext._conf.setIfMissing("spark.broadcast.blockSize", "256k")


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
