"""Churn labels of a monthly panel.

Row semantics: a customer's "later rows" are counted as rows ordered by month,
so a customer who leaves and comes back is not a leaver. The calendar variant
instead asks whether the customer is present one and two calendar months
later. Both need the latest month of the data, which is taken as a scalar
subquery over the period column only, never a window over the whole panel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcraft import columns as C

WEIGHTS = {C.LEAVES_IN_TWO: 1.00002, C.LEAVES_NEXT: 1.00001}  # class weights; every other row weighs 1.0


def month_index(period) -> Column:
    """12 * year + month for a yyyymm integer, so that December + 1 is January."""
    p = F.col(period) if isinstance(period, str) else period
    return (F.floor(p / 100) * 12 + p % 100).cast("int")


def latest_periods(months: DataFrame, period: str = C.PERIOD) -> tuple[Column, Column]:
    """(latest month, latest month before it) as scalar subqueries over a one-column frame."""
    latest = months.agg(F.max(period)).scalar()
    previous = months.where(F.col(period) < latest).agg(F.max(period)).scalar()
    return latest, previous


def churn_class(panel: DataFrame, months: DataFrame | None = None, entity: str = C.ENTITY,
                period: str = C.PERIOD, out: str = C.CLASS) -> DataFrame:
    """Add the ternary churn class by later-row counts.

    Null in the latest month; in the month before it, 'BAJA+1' when the
    customer has no later row, else null; otherwise 'BAJA+1' with no later row,
    'BAJA+2' with exactly one, else 'Continua'.
    """
    months = months if months is not None else panel.select(period)
    latest, previous = latest_periods(months, period)
    w = Window.partitionBy(entity).orderBy(period)
    next1 = F.lead(period, 1).over(w)
    next2 = F.lead(period, 2).over(w)
    p = F.col(period)
    label = (
        F.when(p == latest, F.lit(None).cast("string"))
        .when(p == previous, F.when(next1.isNull(), F.lit(C.LEAVES_NEXT)))
        .when(next1.isNull(), F.lit(C.LEAVES_NEXT))
        .when(next2.isNull(), F.lit(C.LEAVES_IN_TWO))
        .otherwise(F.lit(C.CONTINUES))
    )
    return panel.withColumn(out, label)


def binary_targets(df: DataFrame, cls: str = C.CLASS, null_is_positive: bool = True) -> DataFrame:
    """Weight and the two binary targets.

    clase_peso weighs the churn classes slightly above 1 so that the weight can
    tell the classes apart; clase_binaria is any churn, clase_binaria_2 is
    'BAJA+2' only. With ``null_is_positive`` a null class counts as churn in
    clase_binaria; otherwise it gives a null target.
    """
    c = F.col(cls)
    weight = F.when(c == C.LEAVES_IN_TWO, WEIGHTS[C.LEAVES_IN_TWO]).when(
        c == C.LEAVES_NEXT, WEIGHTS[C.LEAVES_NEXT]).otherwise(1.0)
    any_churn = F.when(c == C.CONTINUES, 0).otherwise(1)
    if not null_is_positive:
        any_churn = F.when(c.isNotNull(), any_churn)
    return df.select(
        "*",
        weight.cast("double").alias("clase_peso"),
        any_churn.cast("int").alias("clase_binaria"),
        F.when(c == C.LEAVES_IN_TWO, 1).otherwise(0).cast("int").alias("clase_binaria_2"),
    )


def label_panel(panel: DataFrame, months: DataFrame | None = None, from_month: int | None = None) -> DataFrame:
    """Churn class plus targets and weight.

    ``from_month`` restricts the work to months >= it: later rows are all a
    label needs, so earlier months can be pruned at the scan. The latest months
    still come from ``months`` (the full period column).
    """
    months = months if months is not None else panel.select(C.PERIOD)
    if from_month is not None:
        panel = panel.where(F.col(C.PERIOD) >= F.lit(from_month))
    return binary_targets(churn_class(panel, months))


def label_counts(labelled: DataFrame) -> DataFrame:
    """Per month: rows per class, per weight and per binary target."""
    c = F.col(C.CLASS)
    return labelled.groupBy(C.PERIOD).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(c == C.CONTINUES).alias("n_continua"),
        F.count_if(c == C.LEAVES_NEXT).alias("n_baja_1"),
        F.count_if(c == C.LEAVES_IN_TWO).alias("n_baja_2"),
        F.count_if(c.isNull()).alias("n_null_class"),
        F.count_if(F.col("clase_peso") == 1.00002).alias("n_peso_baja_2"),
        F.count_if(F.col("clase_peso") == 1.00001).alias("n_peso_baja_1"),
        F.count_if(F.col("clase_peso") == 1.0).alias("n_peso_1"),
        F.count_if(F.col("clase_binaria") == 1).alias("n_binaria_1"),
        F.count_if(F.col("clase_binaria_2") == 1).alias("n_binaria_2_1"),
    )


def churn_class_calendar(panel: DataFrame, months: DataFrame | None = None, entity: str = C.ENTITY,
                         period: str = C.PERIOD, out: str = "clase_calendario") -> DataFrame:
    """Churn class by calendar months: absent in M+1 is 'BAJA+1', else absent in M+2 is 'BAJA+2'.

    Presence in M+1 and M+2 is a count over a RANGE frame on the month index,
    so months with gaps are handled without a self-join. Null when the month
    needed lies after the latest month of the data.
    """
    months = months if months is not None else panel.select(period)
    latest = months.agg(F.max(month_index(period))).scalar()
    idx = month_index(period)
    w = Window.partitionBy(entity).orderBy(idx)
    in1 = F.count(F.lit(1)).over(w.rangeBetween(1, 1))
    in2 = F.count(F.lit(1)).over(w.rangeBetween(2, 2))
    label = (
        F.when(idx + 1 > latest, F.lit(None).cast("string"))
        .when(in1 == 0, F.lit(C.LEAVES_NEXT))
        .when(idx + 2 > latest, F.lit(None).cast("string"))
        .when(in2 == 0, F.lit(C.LEAVES_IN_TWO))
        .otherwise(F.lit(C.CONTINUES))
    )
    return panel.withColumn(out, label)


def last_seen(panel: DataFrame, months: DataFrame | None = None, entity: str = C.ENTITY,
              period: str = C.PERIOD) -> DataFrame:
    """Per customer: first and last month, rows, calendar months missing in between, and
    whether the customer left before the data ends."""
    months = months if months is not None else panel.select(period)
    latest = months.agg(F.max(period)).scalar()
    idx = month_index(period)
    g = panel.groupBy(entity).agg(
        F.min(period).alias("first_month"),
        F.max(period).alias("last_month"),
        F.count(F.lit(1)).alias("n_rows"),
        F.min(idx).alias("_i0"),
        F.max(idx).alias("_i1"),
    )
    return g.select(
        entity,
        "first_month",
        "last_month",
        "n_rows",
        (F.col("_i1") - F.col("_i0") + 1 - F.col("n_rows")).cast("long").alias("n_missing"),
        (F.col("last_month") < latest).alias("left"),
    )


def impossible_leads(panel: DataFrame, entity: str = C.ENTITY, period: str = C.PERIOD) -> DataFrame:
    """Rows whose second next row exists without a first: always empty on a sound panel."""
    w = Window.partitionBy(entity).orderBy(period)
    flagged = panel.withColumn("_n1", F.lead(period, 1).over(w)).withColumn("_n2", F.lead(period, 2).over(w))
    return flagged.where(F.col("_n2").isNotNull() & F.col("_n1").isNull()).drop("_n1", "_n2")
