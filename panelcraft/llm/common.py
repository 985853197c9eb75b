"""Small helpers that the corpus operators share."""

from __future__ import annotations

import hashlib
import string
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcraft.session import checkpoint_dir

# A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
# Tables up to this many rows, counted first, are broadcast; larger ones are joined with a shuffle.
BROADCAST_ROWS = 100_000


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def pin(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the shared checkpoint folder, where it outlives lost executors."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def small(df: DataFrame) -> DataFrame:
    """``df``, marked for broadcasting if a count shows that it is small. Give it a pinned table."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and nothing else. ``lower`` is faster and does the same to pure ASCII."""
    return F.when(text.rlike(r"[^\x00-\x7F]"), F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
                  ).otherwise(F.lower(text))


def hash_fold(doc_id: str, folds: int) -> Column:
    """A document's fold: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def drawn_pieces(texts: DataFrame, share, most_chars: int) -> DataFrame:
    """A random ``share`` of the pieces of at most ``most_chars`` characters that the column ``_text`` falls into.

    Texts of any length take part, long ones with many pieces, and the driver can hold what is drawn. The draw goes by a
    hash of id (``_id``), text and place, and equal pieces count once, so neither rows without an id nor copies add up.
    """
    last = F.floor(F.greatest(F.length("_text") - 1, F.lit(0)) / most_chars)
    order = F.pmod(F.xxhash64("_id", F.xxhash64("_text"), "_piece"), F.lit(1 << 30)) / (1 << 30)
    pieces = texts.select("*", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("_piece")).where(order < share)
    piece = F.substring("_text", (F.col("_piece") * most_chars + 1).cast("int"), F.lit(most_chars))
    return pieces.withColumn("_text", piece).drop("_id", "_piece").distinct()


def pieces_by_key(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
    """The first column's value and the lists of the others for each stretch of equal keys; a stretch ends with its batch."""
    for pdf in batches:
        keys, *columns = (pdf[c].tolist() for c in pdf.columns)
        cuts = np.flatnonzero([a != b for a, b in zip(keys[1:], keys)]) + 1
        for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(keys)]):
            if b > a:
                yield keys[a], *[c[a:b] for c in columns]


def in_frames(rows_of, schema: str, size: int = 10_000):
    """``rows_of``, which turns batches into tuples, as a function that gives data frames of up to ``size`` rows."""
    names = [f.split()[0] for f in schema.split(", ")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = rows_of(batches)
        while part := list(islice(rows, size)):
            yield pd.DataFrame(part, columns=names)

    return run


def text_digests(rows: DataFrame, key: str, order, text: str, separator: str = "") -> DataFrame:
    """``_key`` and ``_sha256``: the SHA-256 of each key's texts, joined in ``order`` by ``separator``.

    The texts of a key stream through one task, which never holds them together. Give it a text key.
    """

    def run(batches):
        last, digest = None, None
        for name, texts in pieces_by_key(batches):
            if digest and name == last:
                digest.update(separator.encode())
            elif digest:
                yield last, digest.hexdigest()
            if not digest or name != last:
                last, digest = name, hashlib.sha256()
            digest.update(separator.join(texts).encode())
        if digest:
            yield last, digest.hexdigest()

    dealt = rows.repartition(key).sortWithinPartitions(key, *order)
    return dealt.select(key, text).mapInPandas(in_frames(run, "_key string, _sha256 string"), "_key string, _sha256 string")
