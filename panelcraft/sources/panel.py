"""Reading, merging and writing the monthly panel.

Two extracts feed the panel: a large historic one and a recent one that
overlaps it, restates some customer-months and carries late rows. Merging is
an upsert by (customer, month): the recent row wins, exact repeats count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcraft import columns as C
from panelcraft.sources.schema import EVENTS_SCHEMA, PANEL_SCHEMA, SCORES_SCHEMA, TRIALS_SCHEMA

ORIGIN = "origen"
ROWS_PER_TASK = 50_000  # of a merge; a row takes 1 to 3 KB there


def read_extract(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """One raw extract with the declared 153-column schema (no inference)."""
    reader = spark.read.schema(PANEL_SCHEMA)
    if fmt == "parquet":
        return reader.parquet(path)
    if fmt == "csv":
        # Plain or gzip CSV with a header; gzip is not splittable, so spread it out after the read.
        return reader.option("header", True).csv(path)
    raise ValueError(f"unknown format {fmt!r}")


def read_extract_csv(spark: SparkSession, path: str, partitions: int | None = None) -> DataFrame:
    df = read_extract(spark, path, "csv")
    return df.repartition(partitions) if partitions else df


def merge_extracts(hist: DataFrame, recent: DataFrame, keys=C.KEYS, with_origin: bool = False,
                   partitions: int | None = None) -> DataFrame:
    """Upsert ``recent`` into ``hist`` by key; exact repeats collapse.

    Within one extract, rows sharing a key are exact copies, so the first row of
    each key, recent ones before historic ones, is the merged one. With
    ``partitions``, the rows are first dealt out by customer to so many tasks, which
    bounds what each one holds however large the files are. They stay there for the
    windows over each customer's months that follow.
    """
    keys = list(keys)
    rows = recent.withColumn(ORIGIN, F.lit("panel_recent")).unionByName(hist.withColumn(ORIGIN, F.lit("panel_hist")))
    if partitions:
        rows = rows.repartition(partitions, keys[0])
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(F.col(ORIGIN).desc()))
    merged = rows.withColumn("_place", place).where("_place = 1").drop("_place")
    return merged if with_origin else merged.drop(ORIGIN)


def merge_partitions(hist: DataFrame, recent: DataFrame) -> int:
    """How many tasks share a merge: at least one for each core, and ``ROWS_PER_TASK`` rows each at most on average."""
    rows = max(hist.count(), recent.count())  # from the Parquet footers
    return max(hist.sparkSession.sparkContext.defaultParallelism, -(-rows // ROWS_PER_TASK))


def load_panel(spark: SparkSession, hist_path: str, recent_path: str, with_origin: bool = False) -> DataFrame:
    """The merged panel: one row per customer-month, the recent extract winning."""
    hist, recent = read_extract(spark, hist_path), read_extract(spark, recent_path)
    return merge_extracts(hist, recent, with_origin=with_origin, partitions=merge_partitions(hist, recent))


def panel_months(spark: SparkSession, hist_path: str, recent_path: str) -> DataFrame:
    """The months present in either extract, read from the period column alone."""
    return read_extract(spark, hist_path).select(C.PERIOD).unionByName(
        read_extract(spark, recent_path).select(C.PERIOD)
    )


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    schemas = {
        "panel_hist": PANEL_SCHEMA, "panel_recent": PANEL_SCHEMA, "model_scores": SCORES_SCHEMA,
        "tuning_trials": TRIALS_SCHEMA, "calendar_events": EVENTS_SCHEMA,
    }
    reader = spark.read
    if name in schemas:
        reader = reader.schema(schemas[name])
    return reader.parquet(table_path(base_dir, name))


def write_panel(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a panel partitioned by month; an overwrite replaces only the months that ``df`` has."""
    df.write.mode(mode).option("partitionOverwriteMode", "dynamic").partitionBy(C.PERIOD).parquet(path)


def snapshot_table(df: DataFrame, name: str) -> None:
    """Copy or replace a named catalog table."""
    df.write.mode("overwrite").saveAsTable(name)


def load_or_read(spark: SparkSession, table: str, parquet_path: str | None = None) -> DataFrame:
    """Use the catalog table if it exists, else the Parquet export, else fail."""
    if spark.catalog.tableExists(table):
        return spark.table(table)
    if parquet_path:
        return spark.read.parquet(parquet_path)
    raise FileNotFoundError(f"neither table {table!r} nor a Parquet export was found")


def write_report_csv(df: DataFrame, path: str) -> None:
    """A report (monthly profile, label counts, contact decisions) as CSV with a header."""
    df.write.mode("overwrite").option("header", True).csv(path)


def write_id_list(df: DataFrame, column: str, path: str) -> None:
    """One id per line, no header, in the frame's order."""
    df.select(column).write.mode("overwrite").option("header", False).csv(path)
