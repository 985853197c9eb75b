"""Blending experiment runs and searching run subsets.

Scores are a long table (run, month, customer, score). A blend of a subset of
runs only counts customers scored by every member. Rather than joining the
score table to a (subset, member) table, which multiplies score rows by the
number of subsets before any reduction, each customer-month's scores are first
gathered into one map (a single shuffle of the score table), and every subset
is then a sum over the runs' scores of that one row. The subset expansion happens inside the task that feeds the next exchange.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcraft import columns as C
from panelcraft.operators.ordering import ordered_positions
from panelcraft.sources.scores import RUN


def members_of(mask: Column, runs) -> Column:
    """The runs whose place is set in the bit mask, in the order of ``runs``."""
    return F.filter(F.array(*[F.lit(r) for r in runs]), lambda run, i: F.getbit(mask, i) == 1)


def subset_table(spark: SparkSession, runs) -> DataFrame:
    """Every non-empty subset of ``runs``: ``mask``, ``members``, ``n_members`` and ``subset_id``.

    Subsets are numbered from 0 by size and then by the places of their members.
    """
    places = F.filter(F.sequence(F.lit(0), F.lit(len(runs) - 1)), lambda i: F.getbit("mask", i) == 1)
    subsets = spark.range(1, 1 << len(runs)).select(F.col("id").alias("mask")).select(
        "mask", places.alias("_places"), members_of(F.col("mask"), runs).alias("members"))
    numbered = ordered_positions(subsets.withColumn("n_members", F.size("members")), [], ["n_members", "_places"],
                                 position_col="subset_id")
    return numbered.select("mask", "members", "n_members", "subset_id")


def gather_scores(scores: DataFrame, keys, value_cols=("score",)) -> DataFrame:
    """One row per key with a map run -> struct(values)."""
    value = F.struct(*[F.col(v) for v in value_cols])
    return scores.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct(F.col(RUN), value))).alias("_by_run"))


def member_values(members: Column, field: str) -> Column:
    return F.transform(members, lambda m: F.try_element_at(F.col("_by_run"), m)[field])


def blend(gathered: DataFrame, runs, keep) -> DataFrame:
    """Mean score of every subset of ``runs``, by ``mask``, for the customers that all its members scored.

    Each run's score is read from the map once per row and then added where the mask has the run, so a subset costs
    a few sums of plain columns.
    """
    runs = list(runs)
    columns = [f"_score_{i}" for i in range(len(runs))]
    rows = gathered.select(*keep, "_by_run", *[F.try_element_at("_by_run", F.lit(r))["score"].alias(c) for r, c in zip(runs, columns)])

    def over_runs(value, start: Column) -> Column:
        return reduce(lambda total, i: total + value(i), range(len(runs)), start)

    missing = over_runs(lambda i: F.when(F.col(columns[i]).isNull(), 1 << i).otherwise(0), F.lit(0).cast("long"))
    subsets = F.explode(F.sequence(F.lit(1).cast("long"), F.lit((1 << len(runs)) - 1).cast("long")))
    exploded = rows.withColumn("_missing", missing).withColumn("mask", subsets).where(F.col("mask").bitwiseAND(F.col("_missing")) == 0)
    total = over_runs(lambda i: F.when(F.getbit("mask", F.lit(i)) == 1, F.col(columns[i])).otherwise(0.0), F.lit(0.0))
    size = F.bit_count("mask")
    return exploded.select(*keep, "mask", members_of(F.col("mask"), runs).alias("members"), size.alias("n_members"),
                           (total / size).alias("score"), "_by_run")


def fixed_blend(scores: DataFrame, members, keys=(C.PERIOD, C.ENTITY)) -> DataFrame:
    """Mean over the listed runs (a run listed twice counts twice) for customers scored by all."""
    gathered = gather_scores(scores.where(F.col(RUN).isin(list(set(members)))), list(keys))
    names = F.array(*[F.lit(m) for m in members])
    vals = F.transform(names, lambda m: F.try_element_at(F.col("_by_run"), m)["score"])
    mean = F.aggregate(vals, F.lit(0.0), lambda acc, x: acc + x) / F.lit(len(members))
    return gathered.where(F.forall(vals, lambda x: x.isNotNull())).select(*keys, mean.alias("score"))
