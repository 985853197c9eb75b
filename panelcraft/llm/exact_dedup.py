"""Exact duplicates by content-defined chunk recipes.

A text is cut after the first sentence or line end past ``MIN_CHUNK`` characters, so equal
passages give equal chunks wherever they stand. A chunk's identifier is its 64-bit hash, and the
hashes are verified: each distinct chunk travels once, after the copies in a task have collapsed,
and hashes that turn out to stand for several chunks get a number for each. Texts are equal
exactly if their lists of identifiers are; only these short lists are grouped and joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcraft.llm.common import ascii_lower, pin

MIN_CHUNK, MAX_CHUNK = 512, 4096
CHUNKS = rf"(?s).{{{MIN_CHUNK},{MAX_CHUNK}}}?[\n.!?]|.{{1,{MAX_CHUNK}}}"


def exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", hash_bits: int = 64) -> DataFrame:
    """One row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal if they are identical after lower-casing A-Z; a null text equals an empty one.
    Of equal texts the row with the largest id stays (null is the smallest id); of rows that repeat
    that id as well, one stays. An empty table gives an empty result. ``hash_bits`` shortens the
    chunk hashes, which changes the work but not the result.
    """
    norm = ascii_lower(F.coalesce(F.col(text), F.lit("")))
    chunks = docs.select(F.col(doc_id).alias("doc_id"), norm.alias("_text")).select(
        "doc_id", "_text", F.regexp_extract_all("_text", F.lit(CHUNKS), F.lit(0)).alias("_chunks"))

    def key(chunk):
        return F.shiftrightunsigned(F.xxhash64(chunk), 64 - hash_bits)

    recipes = pin(chunks.select(
        "doc_id", F.transform("_chunks", key).alias("_recipe"), F.sha2("_text", 256).alias("text_sha256"),
        F.monotonically_increasing_id().alias("_row")))

    pieces = chunks.select(F.explode("_chunks").alias("_chunk")).select(key("_chunk").alias("_h"), "_chunk")
    shared = pin(pieces.distinct().groupBy("_h").count().where("count > 1").select("_h"))
    recipes = _number_shared(recipes, chunks, pieces, shared, key) if not shared.isEmpty() else recipes

    groups = pin(recipes.groupBy("_recipe").agg(
        F.max(F.struct("doc_id", "_row")).alias("_keep"), F.count(F.lit(1)).alias("_n")).where("_n > 1"))
    return recipes.join(groups, "_recipe", "left").select(
        "doc_id", F.when(F.col("_n").isNull(), F.col("doc_id")).otherwise(F.col("_keep.doc_id")).alias("keep_id"),
        F.coalesce("_n", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("_keep._row") == F.col("_row"), F.lit(True)).alias("kept"), "text_sha256")


def _number_shared(recipes: DataFrame, chunks: DataFrame, pieces: DataFrame, shared: DataFrame, key) -> DataFrame:
    """Append to each recipe the numbers of those of its chunks whose hash stands for several chunks."""
    numbers = pieces.join(shared, "_h").distinct().withColumn(
        "_number", F.row_number().over(Window.partitionBy("_h").orderBy("_chunk")).cast("long"))
    placed = chunks.select(
        F.col("doc_id").alias("_id"), F.sha2("_text", 256).alias("_sha"), F.posexplode("_chunks").alias("_pos", "_chunk"))
    lists = placed.withColumn("_h", key("_chunk")).join(numbers, ["_h", "_chunk"]).groupBy("_id", "_sha").agg(
        F.transform(F.sort_array(F.collect_set(F.struct("_pos", "_number"))), lambda x: x["_number"]).alias("_numbers"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_sha256") == F.col("_sha"))
    return recipes.join(lists, same, "left").withColumn(
        "_recipe", F.concat("_recipe", F.coalesce("_numbers", F.array().cast("array<bigint>")))).drop("_id", "_sha", "_numbers")
