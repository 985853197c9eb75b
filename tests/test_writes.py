"""Jobs that write month-partitioned tables touch only the months they change."""

import os

import pytest
from pyspark.sql import functions as F

from panelcraft import columns as C
from panelcraft.plans.labels import merge_recent_extract_job
from panelcraft.sources.panel import read_table, write_panel


@pytest.fixture
def static_overwrite(spark):
    """Spark's own default, under which an overwrite clears the whole table."""
    before = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static")
    yield
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", before)


def _files(path):
    return {m: sorted(os.listdir(os.path.join(path, m))) for m in os.listdir(path) if m.startswith(C.PERIOD)}


def test_merge_rewrites_only_changed_months_and_counts(spark, small_dir, scratch_dir, static_overwrite):
    target = os.path.join(scratch_dir, "panel")
    panel = read_table(spark, small_dir, "panel_hist").where("foto_mes >= 202103").dropDuplicates(list(C.KEYS))
    write_panel(panel, target)
    before, rows = _files(target), spark.read.parquet(target).count()
    changed = panel.where("foto_mes = 202105").withColumn("mrentabilidad", F.lit(-1.0)).limit(3)
    new = panel.where("foto_mes = 202106").withColumn(C.PERIOD, F.lit(202107)).limit(2)
    counts = merge_recent_extract_job(spark, target, changed.unionByName(new))
    after = _files(target)
    assert {m for m in after if before.get(m) != after[m]} == {"foto_mes=202105", "foto_mes=202107"}
    assert spark.read.parquet(target).count() == rows + 2
    assert {r["status"]: r["n"] for r in counts.collect()} == {"replaced": 3, "inserted": 2}
