"""Positions and running sums in a global order, without one task per group.

A window ``partitionBy(group).orderBy(...)`` puts a whole group in one task;
for a month of a very large panel, or one run's scores, that task is the
bottleneck. These helpers use a two-level prefix sum instead:

1. range-partition the rows by (group, order) so that every block holds a
   contiguous slice of one or more groups (ties are split by the later order
   columns, so even a heavily tied score spreads across blocks);
2. total each (group, block) - a table of at most blocks + groups rows;
3. prefix-sum those totals per group and join the offsets back (small side);
4. inside each block (one partition, sorted before the checkpoint) a row's
   place is its index in the partition; running sums are one ordered pass
   over the partition. Adding the block's offset gives the group-wide value,
   so the rows themselves are shuffled only once, by the range exchange.

The block of a row must be the same in the totals and in the row-level branch.
A range exchange samples its input to pick boundaries, so two evaluations of
it could cut differently; the tagged rows are therefore written once with a
reliable ``checkpoint()`` to the shared checkpoint folder, which also pins them
if an executor is lost.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcraft.session import checkpoint_dir, shuffle_partitions

BLOCK = "_block"
IDX = "_idx"
# Offsets tables up to this many rows (one per group and block, a few tens of bytes each) are
# broadcast to the row side; larger ones are joined with a shuffle.
BROADCAST_OFFSETS = 500_000


def _as_sort(c) -> Column:
    return F.col(c).asc() if isinstance(c, str) else c


def ordered_positions(
    df: DataFrame,
    group_cols,
    order,
    sum_cols=(),
    position_col: str = "position",
    blocks: int | None = None,
    size_col: str | None = None,
) -> DataFrame:
    """Add ``position`` (0-based within group, in ``order``) and ``cum_<c>`` running sums.

    ``order`` must be a total order within each group (end it with a unique key)
    for positions to be deterministic. With ``size_col``, the group's row count is
    added under that name and each sum column's group total as ``total_<c>``; they
    come from the per-block totals, so the input is not read a second time.
    """
    spark = df.sparkSession
    group_cols = list(group_cols)
    order = [_as_sort(c) for c in order]
    n = blocks or shuffle_partitions(spark)
    ranged = df.repartitionByRange(n, *[F.col(g).asc() for g in group_cols], *order)
    # Sorting inside each block and numbering its rows before the checkpoint pins both the
    # block and the row's place in it, so no later step has to regroup the rows by block.
    pid = F.spark_partition_id()
    local_index = F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33)
    checkpoint_dir(spark)
    tagged = (
        ranged.sortWithinPartitions(*[F.col(g).asc() for g in group_cols], *order)
        .select("*", pid.alias(BLOCK), local_index.alias(IDX))
        .checkpoint(eager=True)
    )

    totals = tagged.groupBy(*group_cols, BLOCK).agg(
        F.count(F.lit(1)).alias("_bn"), F.min(IDX).alias("_i0"), *[F.sum(c).alias(f"_bs_{c}") for c in sum_cols],
        *[F.count(c).alias(f"_bc_{c}") for c in sum_cols],
    )
    before = Window.partitionBy(*group_cols).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group_cols)
    sizes = [F.sum("_bn").over(whole).alias(size_col), *[F.sum(f"_bs_{c}").over(whole).alias(f"total_{c}")
                                                          for c in sum_cols]] if size_col else []
    # One row per (group, block) that holds the group: at most groups + blocks rows. ``_n0`` is
    # the group's rows in earlier blocks minus the index of its first row in this block.
    offsets = totals.select(
        *group_cols,
        BLOCK,
        (F.coalesce(F.sum("_bn").over(before), F.lit(0)) - F.col("_i0")).alias("_n0"),
        *[F.coalesce(F.sum(f"_bs_{c}").over(before), F.lit(0)).alias(f"_s0_{c}") for c in sum_cols],
        *[F.coalesce(F.sum(f"_bc_{c}").over(before), F.lit(0)).alias(f"_c0_{c}") for c in sum_cols],
        *sizes,
    ).checkpoint(eager=True)
    if offsets.count() <= BROADCAST_OFFSETS:
        offsets = F.broadcast(offsets)

    local = _running_sums(tagged, group_cols, sum_cols) if sum_cols else tagged
    joined = local.join(offsets, group_cols + [BLOCK], "inner")
    out = joined.withColumn(position_col, (F.col(IDX) + F.col("_n0")).cast("long"))
    for c in sum_cols:
        # No value yet in this block: the sum so far is that of the earlier blocks, if any had one.
        earlier = F.when(F.col(f"_c0_{c}") > 0, F.col(f"_s0_{c}"))
        out = out.withColumn(f"cum_{c}", F.coalesce(F.col(f"_cs_{c}") + F.col(f"_s0_{c}"), earlier))
    drop = [BLOCK, IDX, "_n0"] + [f"_{p}_{c}" for p in ("cs", "s0", "c0") for c in sum_cols]
    return out.drop(*drop)


def _running_sums(tagged: DataFrame, group_cols, sum_cols) -> DataFrame:
    """Add ``_cs_<c>``: the running sum of ``c`` within the row's group and block.

    The checkpointed blocks are one partition each and already sorted, so the sums
    are a single pass over each partition (NumPy over Arrow batches) with the open
    group's sums carried from one batch to the next; no shuffle regroups the rows.
    Like a SQL running sum, nulls are skipped and the sum is null until a value is seen.
    """
    integral = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
    types = {f.name: f.dataType for f in tagged.schema.fields}
    out_types = {c: T.LongType() if isinstance(types[c], integral) else T.DoubleType() for c in sum_cols}
    schema = T.StructType(tagged.schema.fields + [T.StructField(f"_cs_{c}", out_types[c]) for c in sum_cols])
    keys = list(group_cols)
    long_out = {c: isinstance(out_types[c], T.LongType) for c in sum_cols}

    def same(a: pd.Series, b: pd.Series) -> pd.Series:
        return (a == b) | (a.isna() & b.isna())

    def run(batches):
        carry_key, carry_sum, carry_seen = None, {}, {}
        for pdf in batches:
            if pdf.empty:
                continue
            unchanged = pd.Series(True, index=pdf.index)
            for k in keys:
                unchanged &= same(pdf[k], pdf[k].shift())
            first = pdf.iloc[0]
            continues = carry_key is not None and all(
                (pd.isna(first[k]) and pd.isna(v)) or first[k] == v for k, v in zip(keys, carry_key))
            unchanged.iloc[0] = continues
            run_id = (~unchanged).cumsum()
            head = run_id == run_id.iloc[0]
            for c in sum_cols:
                vals = pdf[c]
                total = vals.fillna(0).astype("int64" if long_out[c] else "float64")
                cum = total.groupby(run_id).cumsum()
                seen = vals.notna().astype("int64").groupby(run_id).cumsum()
                if continues:
                    cum = cum.where(~head, cum + carry_sum[c])
                    seen = seen.where(~head, seen + carry_seen[c])
                carry_sum[c], carry_seen[c] = cum.iloc[-1], seen.iloc[-1]
                pdf[f"_cs_{c}"] = cum.astype("Int64" if long_out[c] else "float64").where(seen > 0)
            last = pdf.iloc[-1]
            carry_key = [last[k] for k in keys]
            yield pdf

    return tagged.mapInPandas(run, schema)


def group_sizes(df: DataFrame, group_cols, name: str = "group_size") -> DataFrame:
    return df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias(name))


def ntile_from_position(position: Column, size: Column, buckets: int) -> Column:
    """SQL ``ntile(buckets)`` from a 0-based position and the group size.

    The first ``size % buckets`` buckets hold one row more; with fewer rows than
    buckets, rows get buckets 1..size.
    """
    q = F.floor(size / buckets)
    r = size - q * buckets
    big = r * (q + 1)
    return F.when(position < big, F.floor(position / (q + 1)) + 1).otherwise(
        r + F.floor((position - big) / F.greatest(q, F.lit(1))) + 1
    ).cast("int")
