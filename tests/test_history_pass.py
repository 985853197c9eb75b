"""History features in one pass, against the same features as window expressions."""

from pyspark.sql import functions as F

from panelcraft.operators import history as H
from tests.oracle import assert_same


def test_one_pass_equals_windows_across_small_batches(spark):
    rows = spark.range(400).select(
        F.nullif(F.col("id") % 7, F.lit(3)).alias("who"), (F.col("id") / 7).cast("int").alias("month"),
        F.when(F.col("id") % 5 > 0, F.col("id") / 50).cast("int").alias("tenure"),
        F.when(F.col("id") % 11 > 2, F.hash("id") % 1000).alias("a"), F.lit(None).cast("double").alias("b"),
        F.when(F.col("id") % 97 == 0, float("nan")).otherwise(F.col("id") / 3).alias("c"))
    names = dict(entity="who", period="month", slope_on="tenure")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 5)  # customers reach over several batches
    try:
        got = H.history_map(rows, ["a", "b", "c"], keep=("who", "month"), **names).orderBy("who", "month").collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    feature_names = H.history_names(["a", "b", "c"])
    flat = spark.createDataFrame([(r["who"], r["month"], *[r["features"][n] for n in feature_names]) for r in got],
                                 "who long, month int, " + ", ".join(f"{n} double" for n in feature_names))
    want = H.add_history(rows, ["a", "b", "c"], **names).select("who", "month", *feature_names)
    assert_same(flat, want.toPandas(), ["who", "month"])
