"""Upsert bookkeeping for panel merges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcraft import columns as C


def row_hash(columns) -> F.Column:
    """A hash of all values, null-aware, to tell restated rows from identical ones."""
    return F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("\u0000")) for c in columns])


def upsert_counts(current: DataFrame, changes: DataFrame, keys=C.KEYS) -> DataFrame:
    """Counts of inserted, replaced and unchanged customer-months when ``changes`` is upserted."""
    keys = list(keys)
    value_cols = [c for c in changes.columns if c not in keys]
    a = current.select(*keys, row_hash(value_cols).alias("_h0"))
    b = changes.select(*keys, row_hash(value_cols).alias("_h1"))
    joined = b.join(a, keys, "left")
    status = F.when(F.col("_h0").isNull(), "inserted").when(F.col("_h0") == F.col("_h1"), "unchanged").otherwise("replaced")
    return joined.groupBy(status.alias("status")).agg(F.count(F.lit(1)).alias("n"))
