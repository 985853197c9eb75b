"""What the classifiers learn from: texts of any length, and no more than the stated sample. All texts are made up for the tests."""

import random

from pyspark.sql import functions as F

from panelcraft.llm import language_id, quality_model
from panelcraft.llm.common import drawn_pieces


def _prose(seed, words, syllables="ba be bi bo ka ke ki"):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(syllables.split(), k=rng.randint(1, 4))) for _ in range(words))


def test_a_language_with_only_long_texts_is_learnt(spark):
    rows = [(i, _prose(i, 100), "aa") for i in range(60)] + [(100 + i, _prose(i, 20_000, "sch tz ung eit pf ein"), "bb") for i in range(4)]
    models = language_id.learn(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert [models.identify(_prose(999, 50, s))[0] for s in ("ba be bi bo ka ke ki", "sch tz ung eit pf ein")] == ["aa", "bb"]


def test_a_class_with_only_long_texts_is_learnt(spark):
    rows = [(i, _prose(i, 100)) for i in range(60)] + [(100 + i, "### ".join(_prose(i, 20_000).split())) for i in range(6)]
    labels = spark.createDataFrame([(i, int(i < 100)) for i, _ in rows], "doc_id long, quality int")
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    tests = spark.createDataFrame([(1, _prose(999, 80)), (2, "### ".join(_prose(998, 80).split()))], docs.schema)
    got = {r["doc_id"]: r["score"] for r in quality_model.scores(tests, quality_model.learn(docs, labels)).collect()}
    assert got[1] > 0.5 > got[2]


def test_rows_without_an_id_do_not_swell_the_sample(spark):
    texts = spark.range(40_000).select(F.when(F.col("id") % 2 == 0, F.col("id")).alias("_id"), F.concat(F.lit("t"), F.col("id") % 30_000).alias("_text"))
    assert 700 < drawn_pieces(texts, F.lit(0.025), 1000).count() < 1100
    copies = spark.range(40_000).select(F.lit(None).cast("long").alias("_id"), F.lit("same").alias("_text"))
    assert drawn_pieces(copies, F.lit(0.9), 1000).count() <= 1


def test_pieces_cover_long_texts(spark):
    text = _prose(5, 3000)
    frame = spark.createDataFrame([(1, text), (2, "")], "_id long, _text string")
    pieces = {r["_text"] for r in drawn_pieces(frame, F.lit(1.0), 700).collect()}
    assert pieces == {text[i: i + 700] for i in range(0, len(text), 700)} | {""}
