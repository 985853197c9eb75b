"""The stages of the corpus pipeline on rows with awkward columns. All texts are made up for the tests."""

import os
import random

import corpus_pipeline
from panelcraft.session import checkpoint_dir

CLASHING = ["_key", "key", "row", "copies", "copy", "_found", "found", "_copy", "_file", "_at", "_metadata", "size", "grp", "kept"]


def _prose(seed, words=80):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("ba be bi bo ka ke ki".split(), k=rng.randint(1, 4))) for _ in range(words))


def test_stages_keep_any_other_columns(spark, scratch_dir):
    texts = [_prose(i) for i in range(12)]
    rows = [(None if i % 3 else i, t, "xx", "s", *[f"{c}{i}" for c in CLASHING]) for i, t in enumerate([*texts, *texts[:4]])]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, " + ", ".join(f"{c} string" for c in CLASHING))
    frame.write.parquet(f"{scratch_dir}/docs")
    for docs in (frame, spark.read.parquet(f"{scratch_dir}/docs")):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            got = stage(spark, docs, "")
            assert got.columns == frame.columns
            assert {r["text"] for r in got.collect()} == set(texts)
            assert all(tuple(r) in rows for r in got.collect())


def test_only_the_last_result_stays(spark, scratch_dir):
    spark.createDataFrame([(i, _prose(i), "xx", "s") for i in range(40)], "doc_id long, text string, lang string, source string").write.parquet(
        f"{scratch_dir}/documents.parquet")
    before = set(os.listdir(checkpoint_dir(spark))) if os.path.isdir(checkpoint_dir(spark)) else set()
    pieces = corpus_pipeline.run(spark, scratch_dir)
    made = [f for f in set(os.listdir(checkpoint_dir(spark))) - before if f.startswith("corpus-")]
    assert len(made) == 1 and os.listdir(f"{checkpoint_dir(spark)}/{made[0]}") == [str(len(corpus_pipeline.STAGES) - 1)]
    assert pieces.select("doc_id").distinct().count() > 30
