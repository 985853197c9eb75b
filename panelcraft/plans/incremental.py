"""Incremental refresh of the history-feature table after a new extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcraft import columns as C
from panelcraft.operators import history as H
from panelcraft.operators import rows as RW
from panelcraft.operators.merge import row_hash
from panelcraft.session import checkpoint_dir
from panelcraft.sources.panel import merge_extracts, merge_partitions, read_extract, table_path, write_panel

KEYS = list(C.KEYS)
REACH = max(max(H.LAGS), H.ROLLING_PRECEDING)  # how many later rows a change can reach


def changed_rows(hist: DataFrame, recent: DataFrame, merged: DataFrame) -> DataFrame:
    """Keys of the merged panel that the recent extract adds or restates."""
    values = [c for c in C.SOURCE_COLUMNS if c not in KEYS]
    h = hist.dropDuplicates(KEYS).select(*KEYS, row_hash(values).alias("_h0"))
    r = recent.dropDuplicates(KEYS).select(*KEYS, row_hash(values).alias("_h1"))
    diff = r.join(h, KEYS, "left").where(F.col("_h0").isNull() | (F.col("_h0") != F.col("_h1")))
    return diff.select(*KEYS)


def refresh_scope(merged: DataFrame, changed: DataFrame) -> DataFrame:
    """Rows whose history features can differ: changed rows and rows with a changed row among
    their ``REACH`` previous rows. Only customers with a change are windowed."""
    customers = changed.select(C.ENTITY).distinct()
    mine = merged.select(*KEYS).join(customers, C.ENTITY, "left_semi")
    flagged = mine.join(changed.withColumn("_c", F.lit(1)), KEYS, "left").fillna(0, ["_c"])
    w = Window.partitionBy(C.ENTITY).orderBy(C.PERIOD).rowsBetween(-REACH, 0)
    return flagged.withColumn("_hit", F.max("_c").over(w)).where(F.col("_hit") == 1).select(*KEYS)


def refresh_features_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """History features of the customer-months whose history the recent extract changed."""
    hist = read_extract(spark, table_path(data_dir, "panel_hist"))
    recent = read_extract(spark, table_path(data_dir, "panel_recent"))
    merged = RW.parse_text_columns(merge_extracts(hist, recent, partitions=merge_partitions(hist, recent)))
    scope = refresh_scope(merged, changed_rows(hist, recent, merged))
    inputs = merged.join(scope.select(C.ENTITY).distinct(), C.ENTITY, "left_semi")
    marked = inputs.join(scope.withColumn("_in_scope", F.lit(True)), KEYS, "left")
    return H.history_map(marked, C.history_attributes(), wanted=F.col("_in_scope"))


def refresh_feature_table(spark: SparkSession, table: str, recomputed: DataFrame) -> None:
    """Upsert recomputed rows into a feature table partitioned by month; other rows are kept.

    Only the months holding recomputed rows are rewritten; they are pinned in the checkpoint
    folder first because a partition cannot be overwritten while it is read.
    """
    months = [r[0] for r in recomputed.select(C.PERIOD).distinct().collect()]
    current = spark.read.parquet(table).where(F.col(C.PERIOD).isin(months))
    kept = current.join(recomputed.select(*KEYS), KEYS, "left_anti")
    checkpoint_dir(spark)
    write_panel(kept.unionByName(recomputed.select(*current.columns)).checkpoint(), table)
