"""Near duplicates by SimHash fingerprints.

A fingerprint has 64 bits; a bit is set if it is set in over half of the hashes of the text's
word shingles, repeats included. Two fingerprints are linked if they differ in at most
``max_bits`` bits. To find all links without comparing everything, the bits are split into blocks:
fingerprints that differ in d bits agree in all but d blocks, so they share at least one of the
buckets that stand for every choice of the other blocks. Inside a bucket the Hamming distances
decide. A bucket yields a spanning forest of its links, not all pairs, which keeps the groups and
stays small when thousands of copies meet. Large buckets are cut into tiles, and every pair of
tiles is a task of its own.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcraft.llm.common import pin, small

SEED = 42
BITS = 64
TILE = 4096
SLICE = 65_536


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The signed 64-bit SimHash of a text; 0 without words. A-Z count as lower case.

    A text with fewer words than a shingle has one shingle, the whole sequence.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(len(words) - shingle_words, 0)
    starts, ends = starts[: last + 1], ends[-(last + 1):]
    ones = np.zeros(BITS, np.int64)
    digest = xxhash.xxh64_intdigest
    for i in range(0, last + 1, SLICE):
        spans = zip(starts[i: i + SLICE].tolist(), ends[i: i + SLICE].tolist())
        hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > last + 1, bitorder="little").view("<i8")[0])


def block_choices(max_bits: int, rows: int) -> list[int]:
    """Bit masks, one of which any two fingerprints within ``max_bits`` bits agree on.

    With more blocks a mask covers more bits, which keeps chance meetings rare in larger tables:
    the masks have at least as many bits as it takes to number the rows.
    """
    blocks = max_bits + 1
    while blocks < 12 and BITS * (blocks - max_bits) // blocks < max(rows, 2).bit_length() + 4:
        blocks += 1
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    parts = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    return [sum(c) for c in combinations(parts, blocks - max_bits)]


def spanning_links(fingerprints: np.ndarray, max_bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect what the links among these fingerprints connect, one less than members for each group."""
    rest, links = fingerprints.view(np.uint64), []
    while len(rest) > 1:
        front, rest = rest[:1], rest[1:]
        while len(front) and len(rest):
            near = np.bitwise_count(front[:256, None] ^ rest) <= max_bits
            hit = near.any(axis=0)
            if hit.any():
                links.append((front[near.argmax(axis=0)[hit]].view(np.int64), rest[hit].view(np.int64)))
            front, rest = np.concatenate((front[256:], rest[hit])), rest[~hit]
    return links


def _bucket_links(batches, max_bits: int):
    """Links inside each bucket of a partition that is sorted by bucket; a bucket may span batches."""
    held = pd.DataFrame()
    for pdf in batches:
        pdf = pd.concat([held, pdf], ignore_index=True)
        keys = pdf[["_key", "_a", "_b"]].to_numpy()
        cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        complete = cuts[-1] if len(cuts) else 0
        yield from _links_between(pdf["_fp"].to_numpy()[:complete], cuts, max_bits)
        held = pdf.iloc[complete:]
    if len(held):
        yield from _links_between(held["_fp"].to_numpy(), np.array([len(held)]), max_bits)


def _links_between(fingerprints: np.ndarray, ends: np.ndarray, max_bits: int):
    starts = np.concatenate(([0], ends[:-1])).astype(int)
    several = ends - starts > 1
    links = [x for a, b in zip(starts[several], ends[several]) for x in spanning_links(fingerprints[a:b], max_bits)]
    if links:
        yield pd.DataFrame({"src": np.concatenate([a for a, _ in links]), "dst": np.concatenate([b for _, b in links])})


def fingerprint_links(nodes: DataFrame, max_bits: int, tile: int = TILE) -> DataFrame:
    """Links (``src``, ``dst``) that connect all distinct fingerprints ``_fp`` within ``max_bits`` bits of each other."""
    masks = [m - (1 << BITS) if m >> (BITS - 1) else m for m in block_choices(max_bits, nodes.count())]
    buckets = nodes.select("_fp", F.explode(F.array(*[
        F.xxhash64(F.lit(i), F.col("_fp").bitwiseAND(F.lit(m))) for i, m in enumerate(masks)])).alias("_key"))
    large = pin(buckets.groupBy("_key").count().where(F.col("count") > tile).select(
        F.col("_key").alias("_large"), F.ceil(F.col("count") / tile).cast("int").alias("_tiles")))
    own = F.pmod(F.xxhash64("_fp", F.lit(1)), F.col("_tiles")).cast("int")
    tiled = buckets.join(small(large), F.col("_key") == F.col("_large"), "left").withColumn("_own", own).select(
        "_fp", "_key", F.explode(F.when(F.col("_tiles").isNull(), F.array(F.lit(0))).otherwise(
            F.sequence(F.lit(0), F.col("_tiles") - 1))).alias("_other"), F.coalesce("_own", F.lit(0)).alias("_own"))
    pairs = tiled.select("_fp", "_key", F.least("_own", "_other").alias("_a"), F.greatest("_own", "_other").alias("_b"))
    dealt = pairs.repartition("_key", "_a", "_b").sortWithinPartitions("_key", "_a", "_b")
    return dealt.mapInPandas(lambda batches: _bucket_links(batches, max_bits), "src long, dst long").distinct()


def components(links: DataFrame) -> DataFrame:
    """The connected component of every linked node: ``node`` and ``label``, the component's smallest node.

    Each round a node takes the smallest label among its neighbours and then its label's own label,
    which halves long chains. Rounds end when no label changes.
    """
    both = pin(links.union(links.select("dst", "src")).distinct())
    labels = pin(both.groupBy(F.col("src").alias("node")).agg(F.least(F.min("dst"), F.first("src")).alias("label")))
    while True:
        around = both.join(labels, F.col("dst") == F.col("node")).groupBy("src").agg(F.min("label").alias("_near"))
        near = labels.join(around, F.col("node") == F.col("src")).select(
            "node", F.col("label").alias("_old"), F.least("label", "_near").alias("_new"))
        above = labels.select(F.col("node").alias("_node"), F.col("label").alias("_above"))
        labels = pin(near.join(above, F.col("_new") == F.col("_node")).select(
            "node", F.least("_new", "_above").alias("label"), (F.least("_new", "_above") != F.col("_old")).alias("_moved")))
        if labels.where("_moved").isEmpty():
            return labels.select("node", "label")
        labels = labels.select("node", "label")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3, doc_id: str = "doc_id",
                    text: str = "text", tile: int = TILE) -> DataFrame:
    """One row per input row: ``doc_id``, ``fingerprint`` (16 hex digits), ``component_id``.

    ``component_id`` is the smallest id reachable over links, the document itself included. A null
    text equals an empty one: fingerprint zero, linked like any other. Rows that repeat an id with
    equal texts get equal rows. An empty table gives an empty result.
    """

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    prints = pin(docs.select(F.col(doc_id).alias("doc_id"), simhash(F.col(text)).alias("_fp")))
    nodes = pin(prints.groupBy("_fp").agg(F.min("doc_id").alias("_first")))
    linked = components(fingerprint_links(nodes.select("_fp"), max_bits, tile))
    labelled = pin(linked.join(nodes, F.col("node") == F.col("_fp")).select("node", "label", "_first"))
    smallest = labelled.groupBy("label").agg(F.min("_first").alias("_least"))
    reach = labelled.select("node", "label").join(smallest, "label").select("node", "_least")
    found = pin(nodes.join(reach, F.col("_fp") == F.col("node"), "left").select(
        F.col("_fp").alias("_print"), F.coalesce("_least", "_first").alias("component_id")))
    return prints.join(found, F.col("_fp") == F.col("_print")).select(
        "doc_id", F.lower(F.lpad(F.hex("_fp"), 16, "0")).alias("fingerprint"), "component_id")
