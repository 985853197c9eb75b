"""Mixing sources to target sizes by entropy balancing.

Every document gets a rate, the copies the mix should take of it. Rates meet each group's target
and otherwise depart from 1 as little as possible, measured by relative entropy with a cost of the
document's size plus its group's mean size. The solution is an exponential tilt: a document of
size s has the rate exp(m * s / (s + mean)), at most ``max_copies``, with one multiplier m per group.
The multipliers solve the convex dual problem by Newton steps, kept inside a shrinking bracket. As
a rate depends on group and size alone, the steps run over a table of how many documents have each
size. The same table tells how many documents of each size get a copy more than their rate rounded
down: it is read from large sizes to small ones, and each rounding error is passed on to the next size.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcraft.llm.common import pin, small
from panelcraft.operators.ordering import ordered_positions

TOLERANCE = 1e-6


def weighted_targets(groups: DataFrame, weights=(5, 2, 1), max_copies: float = 3.0) -> DataFrame:
    """Add ``target``: all sizes shared out by weight, at most ``max_copies`` times a group's own size.

    ``groups`` has ``grp`` and ``grp_size``. Groups take the weights in turn, by name in code-point
    order with null last. What a capped group cannot take is shared among the others by weight.
    """
    ranked = ordered_positions(groups, [], [F.col("grp").asc_nulls_last()], position_col="_rank")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("_rank") % len(weights) + 1).cast("int"))
    ranked = pin(ranked.withColumn("_weight", weight).withColumn("_most", max_copies * F.col("grp_size")))
    total, level = ranked.agg(F.sum("grp_size"), F.sum("grp_size") / F.sum("_weight")).first()
    while total:
        full = F.col("_most") <= F.col("_weight") * level
        taken, open_weight = ranked.agg(F.sum(F.when(full, F.col("_most"))), F.sum(F.when(~full, F.col("_weight")))).first()
        higher = (total - (taken or 0)) / open_weight if open_weight else level
        if higher <= level * (1 + 1e-12):
            break
        level = higher
    return ranked.withColumn("target", F.least("_most", F.col("_weight") * (level or 0.0))).select("grp", "grp_size", "target")


def _rate(multiplier, size, mean, max_copies: float):
    return F.least(F.lit(max_copies), F.exp(multiplier * size / (size + mean)))


def balance(sizes: DataFrame, targets: DataFrame, max_copies: float = 3.0, max_rounds: int = 60) -> DataFrame:
    """The multiplier ``m`` and mean size ``mean`` of each group of ``targets``.

    ``sizes`` has ``grp``, ``size`` above 0 and ``docs``, the number of documents of that size.
    """
    span = sizes.groupBy("grp").agg(F.sum("docs").alias("_docs"), F.min("size").alias("_min"))
    share = F.col("target") / F.col("grp_size")
    widest = 1 + F.col("mean") / F.col("_min")
    state = targets.where("grp_size > 0 AND target > 0").join(
        span.withColumnRenamed("grp", "_g"), F.col("grp").eqNullSafe(F.col("_g"))).withColumn(
        "mean", F.col("grp_size") / F.col("_docs")).select(
        F.col("grp").alias("_grp"), "target", "mean", (F.least(F.log(share), F.lit(0.0)) * widest - 1e-9).alias("lo"),
        (F.lit(math.log(max_copies)) * widest + 1e-9).alias("hi"),
        F.when(share >= max_copies * (1 - 1e-9), F.lit(math.log(max_copies)) * widest).otherwise(F.log(share)).alias("m"), F.lit(False).alias("done"))
    state = pin(state)
    for _ in range(max_rounds):
        x = F.col("size") / (F.col("size") + F.col("mean"))
        words = F.col("docs") * F.col("size") * _rate(F.col("m"), F.col("size"), F.col("mean"), max_copies)
        sums = sizes.join(small(state), F.col("grp").eqNullSafe(F.col("_grp"))).groupBy("grp").agg(
            F.sum(words).alias("_words"), F.sum(F.when(F.col("m") * x < math.log(max_copies), words * x)).alias("_slope"))
        gap = F.col("_words") - F.col("target")
        lo, hi = F.when(gap < 0, F.col("m")).otherwise(F.col("lo")), F.when(gap > 0, F.col("m")).otherwise(F.col("hi"))
        newton = F.col("m") - gap / F.col("_slope")
        step = F.when((newton > lo) & (newton < hi), newton).otherwise((lo + hi) / 2)
        done = (F.abs(gap) <= TOLERANCE * F.col("target")) | (hi - lo < 1e-9)
        state = pin(state.join(sums, F.col("_grp").eqNullSafe(F.col("grp"))).select(
            "_grp", "target", "mean", lo.alias("lo"), hi.alias("hi"), F.when(done, F.col("m")).otherwise(step).alias("m"),
            done.alias("done")))
        if state.where("NOT done").isEmpty():
            break
    return state.select("_grp", "m", "mean")


def rounded_up(rates: list[float], sizes: list[int], docs: list[int]) -> list[int]:
    """How many documents of each size have their rate rounded up, so that the copies' total size follows the rates'."""
    carry, ups = 0.0, []
    for rate, size, count in zip(rates, sizes, docs):
        part = rate - math.floor(rate + 1e-9)
        short = carry + max(part, 0.0) * size * count
        up = min(max(math.ceil(short / size - 0.5), 0), count) if part > 1e-9 else 0
        ups.append(up)
        carry = short - up * size
    return ups


def mix(docs: DataFrame, targets: DataFrame, group: str = "source", size: str = "size", doc_id: str = "doc_id",
        max_copies: float = 3.0, order: str = "doc_id") -> DataFrame:
    """One row per input row: ``doc_id``, ``grp``, ``size``, ``grp_size``, ``target``, ``rate``, ``copies``.

    ``docs`` should be pinned: it is read several times. ``targets`` has ``grp``, ``grp_size`` and
    ``target``, at most ``max_copies`` times ``grp_size``. A null group is a group. Documents of size 0,
    and those of groups without a target, get rate and copies 0. A hash of ``order``, the id or a field of
    it, decides which documents of one size get a copy more. An empty table gives an empty result.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(group).alias("grp"), F.col(size).cast("long").alias("size"))
    sizes = pin(docs.where("size > 0").groupBy("grp", "size").agg(F.count(F.lit(1)).alias("docs")))
    state = balance(sizes, targets, max_copies)
    plan = pin(targets.join(state, F.col("grp").eqNullSafe(F.col("_grp"))).select(F.col("grp").alias("_g"), "m", "mean"))
    rated = sizes.join(small(plan), F.col("grp").eqNullSafe(F.col("_g"))).select(
        "grp", "size", "docs", _rate(F.col("m"), F.col("size"), F.col("mean"), max_copies).alias("rate"))

    def round_group(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("size", ascending=False)
        return pdf.assign(up=rounded_up(pdf["rate"].tolist(), pdf["size"].tolist(), pdf["docs"].tolist()))

    name = docs.schema["grp"].dataType.simpleString()
    # A group has few distinct sizes: their sum is at most the group's size.
    rounded = pin(rated.groupBy("grp").applyInPandas(round_group, f"grp {name}, size long, docs long, rate double, up long").select(
        F.col("grp").alias("_g"), F.col("size").alias("_s"), "rate", "up"))
    # The positions are joined by key, which null groups need a value for.
    keyed = docs.select("*", F.xxhash64("grp", F.col("grp").isNull()).alias("_key"), F.xxhash64(order).alias("_order"),
                        F.monotonically_increasing_id().alias("_row"))
    placed = ordered_positions(keyed, ["_key", "size"], ["_order", "_row"], position_col="_place")
    totals = targets.select(F.col("grp").alias("_t"), "grp_size", "target")
    same = F.col("grp").eqNullSafe(F.col("_g")) & (F.col("size") == F.col("_s"))
    copies = F.floor(F.col("rate") + 1e-9) + (F.col("_place") < F.col("up")).cast("long")
    return placed.join(small(rounded), same, "left").join(small(totals), F.col("grp").eqNullSafe(F.col("_t")), "left").select(
        "doc_id", "grp", "size", "grp_size", "target", F.coalesce("rate", F.lit(0.0)).alias("rate"),
        F.coalesce(copies, F.lit(0)).cast("long").alias("copies"))
