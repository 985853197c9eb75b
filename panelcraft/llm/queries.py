"""The corpus operators applied to the tables of a data folder, each ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcraft.llm import (exact_dedup, html_text, language_id, licenses, mixing, packing, personal_data, quality_model,
                            quality_rules, simhash)
from panelcraft.llm.common import WORD, hash_fold, pin, table

# Documents of at least this score count as good.
GOOD_SCORE = 0.3


def text_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``size``, the number of words, pinned: the mix reads them several times."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return pin(docs.select("doc_id", "source", size.alias("size")))


def source_mix(sizes: DataFrame, order: str = "doc_id") -> DataFrame:
    """Copies of each document so that the sources' shares follow their weights; see ``mixing``."""
    groups = sizes.groupBy(F.col("source").alias("grp")).agg(F.sum("size").alias("grp_size"))
    return mixing.mix(sizes, pin(mixing.weighted_targets(groups)), order=order)


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the training mix takes of each document."""
    return source_mix(text_sizes(table(spark, data_dir, "documents"))).select(
        "doc_id", "size", F.col("grp_size").alias("source_size"), "target", (F.col("copies") * F.col("size")).alias("taken"),
        F.col("grp").alias("source"), "rate", "copies")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents have equal texts, and which of them stays."""
    return exact_dedup.exact_duplicates(table(spark, data_dir, "documents"))


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in each document; ``n_further`` counts the spans beyond the exact patterns."""
    found = personal_data.personal_data(table(spark, data_dir, "documents"))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(personal_data.span_text(F.col("base")), 256).alias("base_sha256"),
                        personal_data.span_text(F.col("spans")).alias("spans"),
                        (F.size("spans") - F.size("base")).cast("long").alias("n_further"))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of each document; a quarter of the documents is held out from training."""
    docs = table(spark, data_dir, "documents")
    held_out = hash_fold("doc_id", 4) == 2
    models = language_id.learn(docs.where(~held_out))
    return language_id.languages(docs, models).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of each document."""
    return simhash.near_duplicates(table(spark, data_dir, "documents"), shingle_words=3, max_bits=3)


def extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of each web page."""
    pages = table(spark, data_dir, "pages")
    return html_text.extract(pages, html_text.learn(pages))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance that each document is of good quality; a fifth of the documents is held out from training."""
    docs, held_out = table(spark, data_dir, "documents"), hash_fold("doc_id", 5) == 0
    model = quality_model.learn(docs, table(spark, data_dir, "labels").where(~held_out))
    return quality_model.scores(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def find_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in the documents, with their place and how much of the notice is there."""
    return licenses.license_notices(table(spark, data_dir, "documents"))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document stands in the packed training sequences, with a checksum of its token ids."""
    return packing.pack(table(spark, data_dir, "documents"), tokenizer()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def tokenizer(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The content of a tokenizer file; ``folder`` defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def check_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule statistics of each document, and whether the rules and its robust distance let it stay."""
    stats = pin(quality_rules.statistics(table(spark, data_dir, "documents")))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return quality_rules.outliers(stats).select(
        "doc_id", *quality_rules.COUNTS, failed.alias("base_failed"), (~failed & ~F.col("outlier")).alias("kept"), "distance")
