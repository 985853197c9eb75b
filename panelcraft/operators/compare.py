"""What one extract restates of another, before they are merged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcraft import columns as C
from panelcraft.operators.profile import COLUMN


def _difference(name: str, dtype: str) -> Column:
    """One column's name and its two values compared; NaN equals null, and only numbers have a distance."""
    before, after = F.col(f"_old.{name}"), F.col(f"_new.{name}")
    distance = F.lit(None).cast("double")
    if dtype != "string":
        before, after = (F.nullif(x.cast("double"), F.lit(float("nan"))) for x in (before, after))
        distance = F.when(before == after, 0.0).otherwise(F.abs(before - after))
    return F.struct(F.lit(name).alias(COLUMN), (~before.eqNullSafe(after)).alias("changed"),
                    (before.isNull() & after.isNotNull()).alias("filled"), (before.isNotNull() & after.isNull()).alias("emptied"),
                    distance.alias("distance"))


def compare_extracts(old: DataFrame, new: DataFrame, columns, entity: str = C.ENTITY, period: str = C.PERIOD) -> DataFrame:
    """Per month and column, how many of the customer-months that both extracts hold differ, and by how much at most.

    Exact repeats count once. The two extracts meet in one join on their keys; the comparisons are counted
    inside its tasks, so only one row per task, month and column travels on.
    """
    keys, columns = [entity, period], list(columns)
    types = dict(old.dtypes)
    before, after = (df.dropDuplicates(keys).select(*keys, F.struct(*columns).alias(side)) for df, side in ((old, "_old"), (new, "_new")))
    each = before.join(after, keys).select(period, F.inline(F.array(*[_difference(c, types[c]) for c in columns])))
    return each.groupBy(period, COLUMN).agg(
        F.count(F.lit(1)).alias("n_compared"), F.count_if("changed").alias("n_changed"), F.count_if("filled").alias("n_filled"),
        F.count_if("emptied").alias("n_emptied"), F.max("distance").alias("max_change"))
