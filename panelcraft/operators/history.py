"""Per-customer history features over the monthly rows.

All offsets count rows, not calendar months: x@k is x on the customer's k-th
previous row. Every feature of one call shares the window
``partitionBy(entity).orderBy(period)``, so the whole family plans to a single
exchange and sort, however many columns it covers; features are emitted in one
``select`` rather than a ``withColumn`` loop.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from panelcraft import columns as C

LAGS = (1, 2, 3, 6, 12)
ROLLING_PRECEDING = 6
ROWS_AT_ONCE = 500  # rows whose features are computed together: 8 MB for 144 attributes


def customer_window(entity: str = C.ENTITY, period: str = C.PERIOD):
    return Window.partitionBy(entity).orderBy(period)


def _x(name: str, cast: bool = True) -> Column:
    return F.col(name).cast("double") if cast else F.col(name)


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def history_sql(columns, lags=LAGS, preceding: int = ROLLING_PRECEDING, slope_on: str = "cliente_antiguedad",
                entity: str = C.ENTITY, period: str = C.PERIOD,
                features=("lag", "delta", "slope", "max", "min", "mean")) -> list[tuple[str, str]]:
    """(name, SQL expression) pairs: x_lag_k, x_delta_k, then x_slope, x_max, x_min, x_mean
    over the current and up to ``preceding`` previous rows. The slope is least squares of x
    on ``slope_on`` over rows where both exist; fewer than two such rows or a constant
    ``slope_on`` give null.

    The expressions are SQL text so that thousands of them cost one parse on the JVM
    instead of one Python round trip per function call.
    """
    over = f"OVER (PARTITION BY {_q(entity)} ORDER BY {_q(period)})"
    frame = f"OVER (PARTITION BY {_q(entity)} ORDER BY {_q(period)} ROWS BETWEEN {int(preceding)} PRECEDING AND CURRENT ROW)"
    t = f"CAST({_q(slope_on)} AS DOUBLE)"
    out = []
    for c in columns:
        x = f"CAST({_q(c)} AS DOUBLE)"
        for k in lags:
            lagged = f"lag({x}, {int(k)}) {over}"
            if "lag" in features:
                out.append((f"{c}_lag_{k}", lagged))
            if "delta" in features:
                out.append((f"{c}_delta_{k}", f"({x} - {lagged})"))
        if "slope" in features:
            out.append((f"{c}_slope", f"regr_slope({x}, {t}) {frame}"))
        if "max" in features:
            out.append((f"{c}_max", f"max({x}) {frame}"))
        if "min" in features:
            out.append((f"{c}_min", f"min({x}) {frame}"))
        if "mean" in features:
            out.append((f"{c}_mean", f"avg({x}) {frame}"))
    return out


def add_history(df: DataFrame, columns, skip_existing: bool = True, **kwargs) -> DataFrame:
    """Append the history columns as wide columns; names already present are not recomputed."""
    existing = set(df.columns)
    pairs = [(n, e) for n, e in history_sql(columns, **kwargs) if not (skip_existing and n in existing)]
    return df.selectExpr("*", *[f"{e} AS {_q(n)}" for n, e in pairs])


def history_names(columns, lags=LAGS) -> list[str]:
    """Feature names in the order of ``history_values``: per attribute, lag and delta per
    offset, then slope, max, min and mean."""
    names = []
    for c in columns:
        for k in lags:
            names += [f"{c}_lag_{k}", f"{c}_delta_{k}"]
        names += [f"{c}_slope", f"{c}_max", f"{c}_min", f"{c}_mean"]
    return names


def history_values(df: DataFrame, columns, out: str = "history", lags=LAGS, preceding: int = ROLLING_PRECEDING,
                   slope_on: str = "cliente_antiguedad", entity: str = C.ENTITY, period: str = C.PERIOD, keep=(),
                   wanted: Column | None = None) -> DataFrame:
    """(entity, period, array<double>) with every history feature in ``history_names`` order.

    The columns in ``keep`` travel with their rows and stand before the array, so that no join has to move rows of
    thousands of values. With ``wanted``, only the rows that meet it are returned; the others are just looked back on.

    The rows are shuffled and sorted by customer once, each with one array of its attributes. A single pass over
    each partition then computes all features at once and carries over only the few rows that the next ones look
    back on. It runs on Arrow batches: as window expressions, thousands of features don't compile, and as rows per
    attribute they multiply what is sorted.
    """
    columns = list(columns)
    extra = [c for c in keep if c not in (entity, period)]
    rows = df.select(entity, period, F.col(slope_on).cast("double").alias("_t"),
                     F.array(*[F.col(c).cast("double") for c in columns]).alias("_x"),
                     F.coalesce(F.lit(True) if wanted is None else wanted, F.lit(False)).alias("_wanted"), *extra)
    schema = StructType([*df.select(entity, period, *extra).schema, StructField(out, ArrayType(DoubleType()))])
    return rows.repartition(entity).sortWithinPartitions(entity, period).mapInArrow(
        _history_pass(len(columns), tuple(lags), preceding, schema.names), schema)


def _history_pass(width: int, lags: tuple[int, ...], preceding: int, names: list[str]):
    depth = max(*lags, preceding)

    def run(batches):
        earlier = None
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                now = batch.slice(start, ROWS_AT_ONCE)
                seen = now.select([0, 1, 2, 3])
                rows = pa.Table.from_batches([seen] if earlier is None else [earlier, seen]).combine_chunks()
                places = rows.num_rows - now.num_rows + np.flatnonzero(now.column(4).to_numpy(zero_copy_only=False))
                if len(places):
                    kept = now if len(places) == now.num_rows else now.filter(now.column(4))
                    values, known = _look_back(rows, places, width, lags, preceding)
                    offsets = np.arange(len(places) + 1, dtype=np.int32) * (values.size // len(places))
                    history = pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.ravel(), mask=~known.ravel()))
                    yield pa.RecordBatch.from_arrays([*kept.columns[:2], *kept.columns[5:], history], names)
                earlier = rows.slice(max(0, rows.num_rows - depth)).to_batches()[0]

    return run


def _look_back(rows: pa.Table, places: np.ndarray, width: int, lags: tuple[int, ...],
               preceding: int) -> tuple[np.ndarray, np.ndarray]:
    """Features of the rows at ``places``, as (row, attribute, feature), and which of them are not null."""
    def filled(values, shape):
        values = values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
        return (values.fill_null(0.0).to_numpy(zero_copy_only=False).reshape(shape),
                values.is_valid().to_numpy(zero_copy_only=False).reshape(shape))

    x, x_known = filled(pc.list_flatten(rows.column(3)), (-1, width))
    t, t_known = filled(rows.column(2), (-1, 1))
    customer = rows.column(0).combine_chunks().dictionary_encode(null_encoding="encode").indices.to_numpy()

    def back(k):
        """Values and tenure k rows before, and where the customer has them."""
        at = np.maximum(places - k, 0)
        same = ((places >= k) & (customer[at] == customer[places]))[:, None]
        return x[at], x_known[at] & same, t[at], t_known[at] & same

    values = np.zeros((len(places), width, 2 * len(lags) + 4))
    known = np.zeros(values.shape, dtype=bool)
    now, now_known, _, _ = back(0)
    with np.errstate(all="ignore"):
        for i, k in enumerate(lags):
            before, before_known, _, _ = back(k)
            values[..., 2 * i], known[..., 2 * i] = before, before_known
            values[..., 2 * i + 1], known[..., 2 * i + 1] = now - before, now_known & before_known

        frame = [back(k) for k in range(preceding, -1, -1)]
        count = sum(ok.astype(float) for _, ok, _, _ in frame)
        pairs = [(v, u, ok & u_ok) for v, ok, u, u_ok in frame]
        n_pairs = sum(ok.astype(float) for _, _, ok in pairs)
        mean_x = sum(np.where(ok, v, 0.0) for v, _, ok in pairs) / n_pairs
        mean_t = sum(np.where(ok, u, 0.0) for _, u, ok in pairs) / n_pairs
        spread = sum(np.where(ok, (u - mean_t) ** 2, 0.0) for _, u, ok in pairs)
        values[..., -4] = sum(np.where(ok, (u - mean_t) * (v - mean_x), 0.0) for v, u, ok in pairs) / spread
        known[..., -4] = (n_pairs > 1) & (spread != 0)
        # NaN counts as the greatest value, as in Spark's own aggregates.
        values[..., -3] = np.maximum.reduce([np.where(ok, v, -np.inf) for v, ok, _, _ in frame])
        values[..., -2] = np.fmin.reduce([np.where(ok, v, np.nan) for v, ok, _, _ in frame])
        values[..., -1] = sum(np.where(ok, v, 0.0) for v, ok, _, _ in frame) / count
        known[..., -3:] = (count > 0)[..., None]
    return values, known


def history_map(df: DataFrame, columns, keep=C.KEYS, out: str = "features", **kwargs) -> DataFrame:
    """The columns in ``keep`` plus one map<string, double> column holding every history feature.

    The map repeats all names in every row, so it is best made last, after any shuffle.
    """
    columns = list(columns)
    names = F.array(*[F.lit(n) for n in history_names(columns, kwargs.get("lags", LAGS))])
    values = history_values(df, columns, "_values", keep=keep, **kwargs)
    return values.select(*keep, F.map_from_arrays(names, F.col("_values")).alias(out))


def lags(df: DataFrame, columns, order: int = 1, **kw) -> DataFrame:
    """x_lag_1 .. x_lag_order."""
    return add_history(df, columns, lags=tuple(range(1, order + 1)), features=("lag",), **kw)


def deltas(df: DataFrame, columns, order: int = 1, **kw) -> DataFrame:
    """x_delta_1 .. x_delta_order = x - x@i."""
    return add_history(df, columns, lags=tuple(range(1, order + 1)), features=("delta",), **kw)


def seasonal_lag_delta(df: DataFrame, columns, order: int, **kw) -> DataFrame:
    """Lag and delta at one fixed order (6 and 12 in practice)."""
    return add_history(df, columns, lags=(order,), features=("lag", "delta"), **kw)


def rolling_volatility(df: DataFrame, columns, rows: int = 6, prefix: str = "FE_STDDEV_6M_",
                       entity: str = C.ENTITY, period: str = C.PERIOD) -> DataFrame:
    """Sample standard deviation of x over the current and ``rows - 1`` previous rows."""
    if rows < 2:
        raise ValueError("a volatility needs a window of at least 2 rows")
    frame = customer_window(entity, period).rowsBetween(1 - rows, Window.currentRow)
    return df.select("*", *[F.stddev_samp(_x(c)).over(frame).alias(prefix + c) for c in columns])


def lifetime_extrema(df: DataFrame, columns, entity: str = C.ENTITY) -> DataFrame:
    """MAX_<x> and MIN_<x> over the customer's whole history (future rows included),
    as an aggregate joined back rather than an unbounded window."""
    agg = df.groupBy(entity).agg(
        *[F.max(_x(c)).alias(f"MAX_{c}") for c in columns],
        *[F.min(_x(c)).alias(f"MIN_{c}") for c in columns],
    )
    return df.join(agg, entity, "left")


def repair_periods(df: DataFrame, bad_months: dict, entity: str = C.ENTITY, period: str = C.PERIOD,
                   suffix: str = "_corregida") -> DataFrame:
    """x_corregida: in a listed bad month, the mean of x on the previous and next rows
    (original values, null if either is missing); elsewhere x itself."""
    w = customer_window(entity, period)
    cols = []
    for c, months in bad_months.items():
        x = _x(c)
        fixed = (F.lag(x, 1).over(w) + F.lead(x, 1).over(w)) / 2
        cols.append(F.when(F.col(period).isin(list(months)), fixed).otherwise(x).alias(c + suffix))
    return df.select("*", *cols)
