"""The trie of conversation prefixes: which conversations begin alike, and how much text they share.

A node is a distinct sequence of first turns; its members are the conversations that begin with it.
Prefixes are told apart by running sums of hashes of place, role and text, so long conversations are
not read by one task.

What lies below each node is added up by centroid decomposition, which needs about as many steps as a
conversation's share can be halved, however deep the trie is. The members' remaining turns, counted with
repeats, weigh each subtree without adding anything up. In each part of the trie the nodes that have
at least half of the part's weight below them form a path from the top; the last of them, the centroid,
splits the part. Its total is added to that path, and the pieces around it are parts of their own. Parts
of little weight are finished inside one task, larger ones by joins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcraft.llm.common import pin, small, text_digests
from panelcraft.operators.ordering import ordered_positions

# Parts of at most this weight, and so of at most as many nodes, are added up inside a task.
TASK_WEIGHT = 10_000
SUMS = ["_h0", "_h1", "_h2", "_h3"]
VALUES = ["leaves", "saved"]


def _key(conv_id) -> Column:
    """A conversation's id as text that is never null."""
    return F.coalesce(F.concat(F.lit("="), F.col(conv_id).cast("string")), F.lit(""))


def _node(depth: Column, sums: list[Column]) -> Column:
    return F.unhex(F.md5(F.concat_ws(" ", depth, *sums)))


def prefixes(turns: DataFrame) -> DataFrame:
    """One row per turn: ``conv``, ``depth``, ``size`` (the conversation's turns), ``node``, ``parent``, ``bytes``."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    slim = turns.select(_key("conv_id").alias("conv"), "turn", F.octet_length(text).alias("bytes"),
                        F.md5(F.concat(F.length(role).cast("string"), F.lit(" "), role, text)).alias("_said"))
    placed = ordered_positions(slim, ["conv"], [F.col("turn").asc_nulls_first(), "_said"], position_col="_at", size_col="size")
    hashes = [F.xxhash64(F.lit(i), "_at", "_said") for i in range(2)]
    halves = [h for x in hashes for h in (F.shiftrightunsigned(x, 32), x.bitwiseAND(F.lit(0xFFFFFFFF)))]
    hashed = placed.select("conv", "_at", "size", "bytes", *[h.alias(n) for h, n in zip(halves, SUMS)])
    summed = ordered_positions(hashed, ["conv"], ["_at"], SUMS, position_col="_again")
    depth, so_far = F.col("_at") + 1, [F.col(f"cum_{h}") for h in SUMS]
    return summed.select("conv", depth.alias("depth"), "size", "bytes", _node(depth, so_far).alias("node"),
                         _node(F.col("_at"), [s - F.col(h) for s, h in zip(so_far, SUMS)]).alias("parent"))


def _tops(up: np.ndarray) -> np.ndarray:
    """The top above each node, given the node above it; tops are above themselves."""
    while not np.array_equal(up, higher := up[up]):
        up = higher
    return up


def decompose(above: np.ndarray, weight: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sums of ``values`` over each node's subtree by centroid decomposition, for many trees at once.

    ``above`` is each node's parent, or the node itself at a top. ``weight`` falls from every parent to its children.
    """
    sums, nodes, above, weight = np.zeros_like(values), np.arange(len(above)), above.copy(), weight.copy()
    while len(nodes):
        top, here = _tops(above), np.arange(len(nodes))
        path = np.flatnonzero(2 * weight >= weight[top])
        least = np.full(len(nodes), np.iinfo(np.int64).max)
        np.minimum.at(least, top[path], weight[path])
        centroids = path[weight[path] == least[top[path]]]
        centroid = np.zeros(len(nodes), np.int64)
        centroid[top[centroids]] = centroids
        cut = above.copy()
        cut[centroids] = centroids
        total = np.zeros((len(nodes), values.shape[1]), np.int64)
        np.add.at(total, _tops(cut), values[nodes])
        sums[nodes[path]] += total[centroid[top[path]]]
        upper = path[centroid[top[path]] != path]
        weight[upper] -= weight[centroid[top[upper]]]
        left = np.ones(len(nodes), bool)
        left[centroids] = False
        above = np.where(left[above], above, here)
        nodes, weight, above = nodes[left], weight[left], (np.cumsum(left) - 1)[above[left]]
    return sums


def _sums_in_tasks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Subtree sums of whole parts in a partition that is sorted by part; a part may span batches."""

    def add_up(pdf: pd.DataFrame) -> pd.DataFrame:
        at = {n: i for i, n in enumerate(pdf["node"])}
        above = np.fromiter((at.get(p, i) for i, p in enumerate(pdf["parent"])), np.int64, len(pdf))
        sums = decompose(above, pdf["weight"].to_numpy(np.int64), pdf[VALUES].to_numpy(np.int64))
        return pd.DataFrame({"node": pdf["node"], **{v: sums[:, i] for i, v in enumerate(VALUES)}})

    held = pd.DataFrame()
    for pdf in batches:
        pdf = pd.concat([held, pdf], ignore_index=True)
        last = int((pdf["part"] != pdf["part"].iloc[-1]).sum()) if len(pdf) else 0
        if last:
            yield add_up(pdf.iloc[:last].reset_index(drop=True))
        held = pdf.iloc[last:]
    if len(held):
        yield add_up(held.reset_index(drop=True))


def subtree_sums(nodes: DataFrame, members: DataFrame, task_weight: int = TASK_WEIGHT) -> DataFrame:
    """``node`` and the sums of ``VALUES`` over the node and all below it.

    ``nodes`` has ``node``, ``parent``, ``depth``, ``conv`` (any member), ``weight`` and the values, all pinned;
    ``members`` is the result of ``prefixes``.
    """
    columns = ["part", "node", "parent", "depth", "conv", "weight", *VALUES]
    state = nodes.withColumn("part", F.lit(None).cast("binary")).select(columns)
    light, gains = [], []
    while True:
        totals = pin(state.groupBy("part").agg(F.max("weight").alias("_all")))
        state = state.join(small(totals).withColumnRenamed("part", "_part"), F.col("part").eqNullSafe(F.col("_part"))).drop("_part")
        light.append(state.where(F.col("_all") <= task_weight).select(columns))
        if totals.where(F.col("_all") > task_weight).isEmpty():
            break
        heavy = state.where(F.col("_all") > task_weight)
        on_path = 2 * F.col("weight") >= F.col("_all")
        cuts = pin(heavy.where(on_path).groupBy("part").agg(F.min(F.struct("weight", "node", "depth")).alias("_c")).select(
            F.col("part").alias("_part"), F.col("_c.node").alias("_centroid"), F.col("_c.weight").alias("_less"),
            (F.col("_c.depth") + 1).alias("_below")))
        # Below a centroid is what has a child of it among the prefixes of any of its members.
        depths = pin(cuts.select("_below").distinct())
        children = members.join(small(depths), F.col("depth") == F.col("_below"), "left_semi").select(
            F.col("conv").alias("_conv"), F.col("depth").alias("_depth"), F.col("node").alias("_child"), F.col("parent").alias("_over"))
        marked = heavy.join(small(cuts), F.col("part").eqNullSafe(F.col("_part"))).join(
            children, (F.col("conv") == F.col("_conv")) & (F.col("_below") == F.col("_depth")) & (F.col("depth") >= F.col("_below")), "left")
        is_centroid = F.col("node") == F.col("_centroid")
        under = F.coalesce(F.col("_over") == F.col("_centroid"), F.lit(False))
        marked = pin(marked.select(*columns, "_centroid", "_less", "_child", on_path.alias("_path"), is_centroid.alias("_is"),
                                   under.alias("_under")))
        below = pin(marked.where("_is OR _under").groupBy("_centroid").agg(*[F.sum(v).alias(v) for v in VALUES]))
        gains.append(marked.where("_path").select("node", "_centroid").join(small(below), "_centroid").select("node", *VALUES))
        state = marked.where("NOT _is").select(
            F.when(F.col("_under"), F.col("_child")).otherwise(F.col("part")).alias("part"), "node", "parent", "depth", "conv",
            F.when(F.col("_path"), F.col("weight") - F.col("_less")).otherwise(F.col("weight")).alias("weight"), *VALUES)
    rest = light[0]
    for more in light[1:]:
        rest = rest.unionByName(more)
    # Parts of different steps never share a name: a name is the node on top, and null stays with the root.
    dealt = rest.select("part", "node", "parent", "weight", *VALUES).repartition("part").sortWithinPartitions("part")
    sums = dealt.mapInPandas(_sums_in_tasks, "node binary, leaves long, saved long")
    for gain in gains:
        sums = sums.unionByName(gain)
    return sums.groupBy("node").agg(*[F.sum(v).alias(v) for v in VALUES])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, task_weight: int = TASK_WEIGHT) -> DataFrame:
    """One row per node: ``conv_id`` (the smallest member), ``depth``, ``parent_conv_id`` (the parent's ``conv_id``),
    ``n_convs`` (members), ``n_children``, ``n_leaves`` (nodes without children at or below it), ``saved_tokens`` (bytes
    of text that members share with another member, at or below it) and ``ends_sha256``, the digest of the ids of the
    members that end there, ascending and joined by commas.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations``, with ``conv_id``, adds those without
    turns. The root, of depth 0, has all conversations as members. Turns go by number, null first; equal numbers
    go by a hash of role and text. A null role or text counts as empty, and rows without a conversation id form one
    conversation of null id, which an otherwise null ``conv_id`` stands for. An empty table gives an empty result.
    """
    kind = turns.schema["conv_id"].dataType
    members = pin(prefixes(turns))
    ends = members.where("depth = 1").select("conv", "size")
    if conversations is not None:
        ends = ends.unionByName(conversations.select(_key("conv_id").alias("conv"), F.lit(0).cast("long").alias("size")))
    ends = ends.groupBy("conv").agg(F.max("size").alias("size"))
    root, depth0, none = _node(F.lit(0), [F.lit(0)] * len(SUMS)), F.lit(0).cast("long"), F.lit(None).cast("binary")
    every = members.unionByName(ends.select("conv", depth0.alias("depth"), "size", F.lit(0).alias("bytes"), root.alias("node"),
                                            none.alias("parent")))
    conv_id = F.expr("substr(conv, 2)")
    conv_id = F.when(conv_id != "", conv_id).cast(kind)
    nodes = pin(every.groupBy("node").agg(
        F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.min(conv_id).alias("conv_id"), F.min("conv").alias("conv"),
        F.count(F.lit(1)).alias("n_convs"), F.sum(F.col("size") - F.col("depth") + 1).alias("weight"), F.first("bytes").alias("bytes")))
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("_p")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = pin(nodes.join(children, F.col("node") == F.col("_p"), "left").drop("_p").fillna(0, ["n_children"]).withColumn(
        "leaves", (F.col("n_children") == 0).cast("long")).withColumn("saved", (F.col("n_convs") - 1) * F.col("bytes")))
    sums = subtree_sums(nodes, members, task_weight).select(F.col("node").alias("_s"), F.col("leaves").alias("n_leaves"),
                                                            F.col("saved").alias("saved_tokens"))
    ending = every.where("depth = size").select(F.hex("node").alias("_n"), conv_id.alias("_id"),
                                                F.coalesce(conv_id.cast("string"), F.lit("")).alias("_text"))
    digests = text_digests(ending, "_n", ["_id"], "_text", ",")
    above = nodes.select(F.col("node").alias("_a"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(sums, F.col("node") == F.col("_s")).join(above, F.col("parent") == F.col("_a"), "left").join(
        digests, F.hex("node") == F.col("_key"), "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
