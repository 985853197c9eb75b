"""Standing of each customer within the month: quantile buckets and percent ranks.

Each column has its own order, so ranking many columns with windows would sort
the wide rows once per column, and a window partitioned by month puts a whole
month in one task. Instead the columns are unpivoted to a narrow long table
(customer, month, column, value), ranked per (month, column) with the
two-level prefix sum, and folded back per customer-month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcraft import columns as C
from panelcraft.operators.ordering import ntile_from_position, ordered_positions

COLUMN, VALUE = "column_name", "value"


def unpivot(df: DataFrame, columns, keys=C.KEYS) -> DataFrame:
    """(keys..., column_name, value double), one row per key and column."""
    return df.select(*keys, *[F.col(c).cast("double").alias(c) for c in columns]).unpivot(
        list(keys), list(columns), COLUMN, VALUE
    )


def fold_to_map(long: DataFrame, value: str, keys=C.KEYS, out: str = "features", suffix: str = "") -> DataFrame:
    """Keys plus a map column_name+suffix -> value; one row per key."""
    name = F.concat(F.col(COLUMN), F.lit(suffix)) if suffix else F.col(COLUMN)
    return long.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct(name, F.col(value)))).alias(out))


def fold_to_columns(long: DataFrame, value: str, columns, keys=C.KEYS, suffix: str = "") -> DataFrame:
    """Keys plus one column per name (pivot with the names given, so no extra pass to find them)."""
    return long.groupBy(*keys).pivot(COLUMN, list(columns)).agg(F.first(value)).select(
        *keys, *[F.col(c).alias(c + suffix) for c in columns]
    )


def period_ntile(df: DataFrame, columns, buckets: int = 20, entity: str = C.ENTITY, period: str = C.PERIOD) -> DataFrame:
    """Long table (entity, period, column_name, bucket): equal-count buckets within the month,
    ordered by value ascending with nulls last and ties by entity, like SQL ntile."""
    long = unpivot(df, columns, (entity, period))
    group = [period, COLUMN]
    ranked = ordered_positions(long, group, [F.col(VALUE).asc_nulls_last(), F.col(entity).asc()], size_col="_size")
    return ranked.select(
        entity, period, COLUMN, ntile_from_position(F.col("position"), F.col("_size"), buckets).alias("bucket")
    )


def period_percent_rank(df: DataFrame, columns, entity: str = C.ENTITY, period: str = C.PERIOD) -> DataFrame:
    """Long table (entity, period, column_name, pct): (r - 1) / (n - 1) where r is the rank of the
    value in its month (ties and nulls share the lowest rank, nulls after all values) and n
    the month's row count; 0 for a one-row month.

    Ranks are computed on the distinct values of each month and column (a count per value,
    combined map-side), so a heavily repeated value costs one row, not one per occurrence.
    """
    long = unpivot(df, columns, (entity, period))
    group = [period, COLUMN]
    counts = long.groupBy(*group, VALUE).agg(F.count(F.lit(1)).alias("_cnt"))
    ranked = ordered_positions(counts, group, [F.col(VALUE).asc_nulls_last()], sum_cols=["_cnt"], size_col="_values")
    ranks = ranked.withColumnRenamed("total__cnt", "_n").select(
        F.col(period).alias("_rp"), F.col(COLUMN).alias("_rc"), F.col(VALUE).alias("_rv"),
        F.when(F.col("_n") > 1, (F.col("cum__cnt") - F.col("_cnt")) / (F.col("_n") - 1)).otherwise(F.lit(0.0)).alias("pct"),
    )
    cond = (F.col(period) == F.col("_rp")) & (F.col(COLUMN) == F.col("_rc")) & F.col(VALUE).eqNullSafe(F.col("_rv"))
    return long.join(ranks, cond).select(entity, period, COLUMN, "pct")


def approx_bucket_bounds(df: DataFrame, columns, buckets: int = 20, accuracy: int = 10000,
                         period: str = C.PERIOD) -> DataFrame:
    """Per month, the approximate j/buckets quantiles (j = 1..buckets-1) of each column,
    computed in one aggregation pass without unpivoting."""
    probs = [j / buckets for j in range(1, buckets)]
    return df.groupBy(period).agg(
        *[F.percentile_approx(F.col(c).cast("double"), probs, accuracy).alias(f"_q_{c}") for c in columns]
    )


def approx_period_buckets(df: DataFrame, columns, buckets: int = 20, accuracy: int = 10000,
                          period: str = C.PERIOD) -> DataFrame:
    """Add x_percentil from approximate monthly quantiles: 1 + the number of bounds below x.

    Equal values share a bucket and buckets never decrease as x grows. The bounds
    table has one row per month, so it is small enough to join by broadcast.
    """
    bounds = approx_bucket_bounds(df, columns, buckets, accuracy, period)
    joined = df.join(F.broadcast(bounds), period, "left")
    buckets_cols = {
        f"{c}_percentil": F.when(
            F.col(c).isNotNull(),
            (F.size(F.filter(F.col(f"_q_{c}"), lambda b: b < F.col(c).cast("double"))) + 1).cast("int"),
        )
        for c in columns
    }
    return joined.withColumns(buckets_cols).drop(*[f"_q_{c}" for c in columns])
