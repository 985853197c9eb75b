"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, data_dir) and works on all documents that the one before it kept.
``run`` writes every stage's result as Parquet to the shared checkpoint folder and reads it again
for the next, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcraft.llm import exact_dedup, language_id, packing, simhash
from panelcraft.llm.common import pin, table
from panelcraft.llm.queries import source_mix, text_sizes, tokenizer
from panelcraft.session import checkpoint_dir


def _keyed(docs: DataFrame) -> DataFrame:
    """Each row as ``row`` with a ``key`` that no two rows share and that stays the same whenever the rows are read: their place in their file.

    Rows that do not come straight from files are written to the shared checkpoint folder first.
    """
    try:
        place = docs.metadataColumn("_metadata")
        keyed = docs.select(F.struct("*").alias("row"), F.md5(place["file_path"]).alias("_file"), place["row_index"].alias("_at"))
    except AnalysisException:
        folder = f"{checkpoint_dir(docs.sparkSession)}/keyed-{uuid.uuid4().hex}"
        docs.write.parquet(folder)
        return _keyed(docs.sparkSession.read.schema(docs.schema).parquet(folder))
    return keyed.select("row", F.unhex(F.concat("_file", F.lpad(F.hex("_at"), 16, "0"))).alias("key"))


def _texts(keyed: DataFrame, *order) -> DataFrame:
    """Text and source of the rows with an id of their own, which sorts by ``order`` first."""
    return keyed.select(F.struct(*order, "key").alias("doc_id"), "row.text", "row.source")


def _kept(keyed: DataFrame, keys: DataFrame) -> DataFrame:
    return keyed.join(keys, "key", "left_semi").select("row.*")


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters and those that fit none of the languages."""
    identify = language_id.identifier(language_id.learn(docs))
    rows = docs.select(F.struct("*").alias("row"), identify("text").alias("found"))
    return rows.where("NOT found.rejected").select("row.*")


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one of the documents with equal texts, the one with the largest id."""
    keyed = _keyed(docs)
    found = exact_dedup.exact_duplicates(_texts(keyed, "row.doc_id"))
    return _kept(keyed, found.where("kept").select("doc_id.key"))


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group, the one with the smallest id."""
    keyed = _keyed(docs)
    found = simhash.near_duplicates(_texts(keyed, F.col("row.doc_id").isNull().alias("none"), "row.doc_id"))
    return _kept(keyed, found.where("doc_id = component_id").select("doc_id.key"))


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or drop documents so that the sources reach their target shares."""
    keyed = _keyed(docs)
    sizes = text_sizes(_texts(keyed, "row.doc_id"))
    copies = pin(source_mix(sizes, order="doc_id.doc_id").where("copies > 0").select("doc_id.key", "copies"))
    repeats = F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))
    return keyed.join(copies, "key").select("row", repeats.alias("copy")).select("row.*")


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of the documents, placed in training sequences."""
    return packing.pack(docs, tokenizer())


STAGES = [
    ("language", known_language),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("source mix", mixed),
    ("packing", packed),
]


def _remove(spark: SparkSession, folder: str) -> None:
    """Delete a folder in the store it lies in."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the stages to ``documents`` and return the packed pieces. A stage's result is deleted once the next one's is written."""
    docs, folder = table(spark, data_dir, "documents"), f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
        if i:
            _remove(spark, f"{folder}/{i - 1}")
    return docs
