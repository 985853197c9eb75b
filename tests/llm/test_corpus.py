"""Corpus operators on small rows against brute force, round trips and held-out texts. All texts are made up for the tests."""

import json
import os
import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from panelcraft.llm import (exact_dedup, html_text, language_id, licenses, mixing, packing, personal_data, quality_model,
                            quality_rules, simhash)
from panelcraft.llm.common import pin
from panelcraft.llm.queries import source_mix, text_sizes, tokenizer

SCHEMA = "doc_id long, text string, lang string, source string, kept string, _text string"


def _prose(seed, words, syllables="ba be bi bo bu da de di do du ka ke ki ko ku"):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(syllables.split(), k=rng.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, a repeated row, nulls in every column, no words, one very long text, clashing column names."""
    base = _prose(1, 400)
    texts = [base, base.upper(), base + " end", None, "", "  \n ", _prose(2, 60_000), _prose(3, 3), "É", "é", _prose(3, 3)]
    rows = [(i, t, "xx" if i % 2 else None, None if i % 3 else "s", "k", "t") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], (None, "only text", None, None, None, None)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("bits", [64, 3])
def test_exact_duplicates_equal_grouping_by_text(docs, bits):
    got = exact_dedup.exact_duplicates(docs, hash_bits=bits).collect()
    groups = {}
    for r in docs.collect():
        key = "".join(c.lower() if c.isascii() else c for c in r["text"] or "")
        groups.setdefault(key, []).append(r["doc_id"])
    want = {i: (max(g, key=lambda x: -1 if x is None else x), len(g)) for g in groups.values() for i in g}
    assert len(got) == 13 and all(want[r["doc_id"]] == (r["keep_id"], r["group_size"]) for r in got)
    assert sum(r["kept"] for r in got) == len(groups)


def test_near_duplicates_equal_brute_force_components(spark):
    rng = random.Random(5)
    texts = [_prose(9, 300)]
    for i in range(300):  # a chain of small edits, and texts of their own
        words = texts[-1].split() if i % 3 else _prose(100 + i, 60).split()
        words[rng.randrange(len(words))] = "zu"
        texts.append(" ".join(words))
    frame = spark.createDataFrame(list(enumerate([*texts, None, ""])), "doc_id long, text string")
    prints = [simhash.fingerprint(t) & (1 << 64) - 1 for t in [*texts, None, ""]]
    root = list(range(len(prints)))
    for a, b in combinations(range(len(prints)), 2):
        if (prints[a] ^ prints[b]).bit_count() <= 3:
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    for tile in (4096, 8):  # small tiles send the buckets through several tasks
        got = {r["doc_id"]: r for r in simhash.near_duplicates(frame, tile=tile).collect()}
        assert [got[i]["component_id"] for i in range(len(prints))] == root
    assert got[301]["fingerprint"] == "0" * 16


def test_any_two_close_fingerprints_share_a_block():
    rng = random.Random(1)
    for rows in (10, 10**6, 10**11):
        masks = simhash.block_choices(3, rows)
        for _ in range(300):
            a = rng.getrandbits(64)
            b = a ^ sum(1 << i for i in rng.sample(range(64), 3))
            assert any(a & m == b & m for m in masks)


def test_packing_returns_every_id_once_and_fills_sequences(docs):
    spec, window = tokenizer(), 256
    rows = packing.pack(docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]), spec, window=window).collect()
    from tokenizers import Tokenizer
    whole, text = Tokenizer.from_str(spec), {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    pieces, sequences = {}, {}
    for r in sorted(rows, key=lambda r: (r["doc_id"], r["start"])):
        assert r["start"] == sum(map(len, pieces.setdefault(r["doc_id"], []))) // 4
        pieces[r["doc_id"]].append(bytes(r["ids"]))
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for i, parts in pieces.items():
        assert np.frombuffer(b"".join(parts), "<u4").tolist() == [*whole.encode(text[i], add_special_tokens=False).ids, 1]
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= window


def test_word_cache_agrees_with_the_tokenizer_on_odd_text():
    from tokenizers import Tokenizer
    spec = tokenizer()
    encode, whole = packing.Encoder(spec), Tokenizer.from_str(spec)
    for text in ("J̌ İX ΣΑΣ", "<|endoftext|> a", "<|ENDOFTEXT|> it's 12ab", "a b\x85c\x1cd", "漢字 x\x01", "", " \n"):
        assert np.frombuffer(encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


def test_best_fit_takes_the_tightest_sequence():
    assert packing.best_fit([6, 5, 4, 3, 2], 10) == ([0, 1, 0, 1, 1], [0, 0, 6, 5, 8], 2)


def test_mix_meets_targets_and_limits(spark):
    rng = random.Random(2)
    rows = [(i, "w " * int(rng.lognormvariate(4, 1)), rng.choice(["a", "a", "a", "b", "c", None])) for i in range(3000)]
    sizes = text_sizes(spark.createDataFrame([*rows, (3000, None, "d")], "doc_id long, text string, source string"))
    got = source_mix(sizes).toPandas()
    assert len(got) == 3001 and got["copies"].between(0, 3).all()
    totals = got.assign(taken=got["copies"] * got["size"]).groupby("grp", dropna=False).agg({"taken": "sum", "target": "first", "grp_size": "first"})
    assert totals["target"].sum() == pytest.approx(got["size"].sum())
    assert (totals["target"] <= 3 * totals["grp_size"] + 1e-6).all()
    assert ((totals["taken"] - totals["target"]).abs() <= 0.01 * totals["target"] + 1).all()


def test_personal_data_spans(spark):
    text = ("é a@b.co_d@e.fr, +1 (017) 555-7713 or 1.2.3.4.5.6.7.8 or 256.1.1.1 or 4111 1111 1111 1111 or 4111-1111-1111-1112 or "
            + "1" * 3000 + " x" * 50_000)
    rows = personal_data.personal_data(spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string"))
    got = {r["doc_id"]: [(s["kind"], text[s["start"]: s["end"]]) for s in r["base"]] for r in rows.collect()}
    assert got == {1: [("email", "a@b.co"), ("email", "_d@e.fr"), ("phone", "+1 (017) 555-7713"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8"),
                       ("card", "4111 1111 1111 1111")], 2: [], 3: []}


def test_reliable_labelers_carry_the_vote():
    chance = personal_data.reliabilities([((1, 1, 0), 500), ((-1, 0, -1), 500), ((0, 1, 0), 5), ((0, 0, -1), 5)])
    assert chance[0, 1, 0] > 0.5 > chance[0, 0, -1]


def test_languages_of_unseen_texts_and_rejection():
    sounds = {"aa": "ba be bi bo ka ke ki", "bb": "sch tz ung eit pf ein", "cc": "ción ado ez ie ar lo"}
    models = language_id.fit({k: [_prose(i, 150, s) for i in range(60)] for k, s in sounds.items()})
    for k, s in sounds.items():
        lang, score, rejected = models.identify(_prose(999, 50, s))
        assert lang == k and 0.5 < score <= 1 and not rejected
    assert models.identify("漢字 " * 50)[2] and models.identify("12 !")[0] == models.identify(None)[0] == "und"


def test_language_models_sum_to_one():
    models = language_id.fit({"aa": [_prose(i, 80) for i in range(9)]})
    total = sum(np.exp(-models.entropies(c)[0] * 3) for c in "abdeikouxyz")
    assert 0 < total[0] <= 1.0


def test_quality_of_unseen_texts():
    good = [_prose(i, 120) for i in range(80)]
    poor = [" ".join(w + "###" for w in _prose(i, 120).split()) for i in range(80)]
    weights, slope, shift = quality_model.fit(good + poor, np.repeat([True, False], 80))
    margins = [slope * weights[quality_model.indicators(t)].sum() + shift for t in (_prose(999, 50), "ba### ke### ##")]
    assert margins[0] > 0 > margins[1]
    assert len(quality_model.indicators(None)) == 0


def test_rule_counts():
    text = "a b c\na b c\n\n x # é\na b c"
    assert quality_rules.count_text(text) == (12, 12, 1, 2, 9)
    assert quality_rules.count_text(None) == quality_rules.count_text(" \n") == (0, 0, 0, 0, 0)


def test_outliers_leave_ordinary_texts(spark):
    rows = [(i, _prose(i, 200), "xx", "s") for i in range(200)] + [(999, "### " * 300, "xx", "s"), (1000, None, None, None)]
    stats = pin(quality_rules.statistics(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")))
    assert [r["doc_id"] for r in quality_rules.outliers(stats).where("outlier").collect()] == [999]


def test_license_notice_with_changes(spark):
    long = licenses.TEMPLATES[2][1].replace("free of charge", "at no charge")
    text = f"é Some words. {long} More. Licensed under CC BY-NC 4.0. The license of a driver."
    got = licenses.TemplateIndex().scan(text)
    assert [m[0] for m in got] == ["MIT", "CC-BY-NC-4.0"] and got[0][1] > 0.9
    assert text[got[1][2]: got[1][3]] == "Licensed under CC BY-NC 4.0"
    assert licenses.TemplateIndex().scan(None) == []


def test_article_of_pages_in_unseen_layouts(spark):
    texts = [_prose(i, 30) for i in range(12)]
    pages = [(i, f"u{i}", f"<html><head><title>t</title></head><body><nav><li>{_prose(i, 1)}</li><li>x</li></nav><article><h1>{_prose(i, 4)}"
              f"</h1><p>{texts[i % 12]}<p>{_prose(i + 50, 40)}</article><footer>(c) me</footer>") for i in range(40)]
    frame = spark.createDataFrame([*pages, (98, None, None), (99, "u", "")], "page_id long, url string, html string")
    model = html_text.learn(frame)
    got = {r["page_id"]: r["text"] for r in html_text.extract(frame, model).collect()}
    assert all(got[i] == "\n\n".join([_prose(i, 4), texts[i % 12], _prose(i + 50, 40)]) for i in range(40))
    assert got[98] == got[99] == ""
    page = ("<div class='menu'><a>Home</a></div><div class='post-content'><h1>A &amp; B</h1><p>One  <b>two</b>\nthree</p></div>"
            "<div id='comments'><p>I like it</p></div><script>x('<p>no</p>')</script>")
    assert html_text.main_text(page, model, html_text.BlockReader()) == "A & B\n\nOne two three"
    # Wrappers around the whole page whose names speak of its parts.
    for start, end in (("<body class='fixed-nav'>", ""), ("<body><div class='site has-footer'>", "</div>"), ("<body><form id='f'>", "</form>")):
        wrapped = pages[5][2].replace("<body>", start) + end
        assert html_text.main_text(wrapped, model, html_text.BlockReader()) == got[5]


def test_articles_are_learnt_from_rare_or_no_markup(spark):
    def page(i, tag):
        return (f"<body><nav><li>{_prose(i, 1)}</li></nav><{tag}><h1>{_prose(i, 4)}</h1><p>{_prose(i + 50, 40)}</p></{tag.split()[0]}>"
                f"<footer>me</footer>")

    plain = [(i, page(i, "div class='post'")) for i in range(400)]
    for rows in (plain, [*plain, (400, page(400, "article"))]):
        frame = spark.createDataFrame(rows, "page_id long, html string")
        model = html_text.learn(frame, sample_pages=8)
        assert _prose(57, 40) in html_text.main_text(plain[7][1], model, html_text.BlockReader())


def test_personal_data_after_a_number_that_is_none(spark):
    text = "555-123-4567 (555) 987-6543 or +49 30 12345678"  # made-up numbers
    rows = personal_data.personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert [text[s["start"]: s["end"]] for s in rows[0]["base"]] == ["+49 30 12345678"]


def test_mix_meets_targets_with_a_few_very_long_texts(spark):
    for long, size, share in ((20, 500_000, 0.4), (20, 500_000, 1.4), (40, 200_000, 0.6)):
        docs = pin(spark.range(40_000).selectExpr("id AS doc_id", "'s' AS source", f"IF(id < {long}, {size}, 100 + id % 400) AS size"))
        total = docs.agg(F.sum("size")).first()[0]
        targets = spark.createDataFrame([("s", total, share * total)], "grp string, grp_size long, target double")
        taken = mixing.mix(docs, targets).agg(F.sum(F.col("copies") * F.col("size"))).first()[0]
        assert taken == pytest.approx(share * total, rel=1e-3)


def test_license_notices_in_a_list():
    for gap in ("", "and b.js ", "x y z "):
        text = " ".join(f"{gap}{n}.js Released under the MIT License." for n in "abcdef")
        found = licenses.TemplateIndex().scan(text)
        assert [text[a:b] for _, _, a, b in found] == ["Released under the MIT License"] * 6
    for name, notice in licenses.TEMPLATES:
        assert [m[:2] for m in licenses.TemplateIndex().scan(f"Some words. {notice} More words.")] == [(name, 1.0)]
    assert {"AGPL-3.0-or-later", "LGPL-3.0-or-later", "BSD-2-Clause"} <= {n for n, _ in licenses.TEMPLATES}


def test_small_groups_are_judged_by_their_own_texts(spark):
    long_words = [(1000 + i, " ".join(w * 4 for w in _prose(i, 200).split()), "yy", "s") for i in range(12)]
    rows = [(i, _prose(i, 200), "xx", "s") for i in range(200)] + long_words + [(2000, "### " * 300, "yy", "s")]
    stats = pin(quality_rules.statistics(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")))
    assert [r["doc_id"] for r in quality_rules.outliers(stats).where("outlier").collect()] == [2000]


def test_corpus_stages_keep_texts_that_share_an_id(spark, scratch_dir):
    texts = [_prose(i, 80) for i in range(12)]
    rows = [(None if i % 3 else 7, t, "xx", "s") for i, t in enumerate([*texts, *texts[:4]])]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    frame.write.parquet(f"{scratch_dir}/docs")
    for docs in (frame, spark.read.parquet(f"{scratch_dir}/docs")):
        for stage in (corpus_pipeline.without_copies, corpus_pipeline.without_near_copies):
            assert sorted(r["text"] for r in stage(spark, docs, "").collect()) == sorted(texts)
        assert sorted(r["text"] for r in corpus_pipeline.mixed(spark, docs, "").collect()) == sorted([*texts, *texts[:4]])


def test_empty_tables(spark, empty):
    assert exact_dedup.exact_duplicates(empty).count() == 0
    assert simhash.near_duplicates(empty).count() == 0
    assert packing.pack(empty, json.dumps(json.loads(tokenizer()))).count() == 0
    assert source_mix(text_sizes(empty)).count() == 0
    assert personal_data.personal_data(empty).count() == 0
    assert language_id.languages(empty, language_id.learn(empty)).count() == 0
    assert quality_rules.outliers(pin(quality_rules.statistics(empty))).count() == 0
    assert licenses.license_notices(empty).count() == 0
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality_model.scores(empty, quality_model.learn(empty, labels)).count() == 0
    assert html_text.learn(empty.select(F.col("doc_id").alias("page_id"), F.col("text").alias("html"))) is None
    assert os.environ["TOKENIZER_DIR"]


def test_personal_data_beyond_the_exact_patterns(spark):
    """Made-up numbers, addresses and keys: some are announced, some denied, and some only stand after a word seen elsewhere."""
    def phone(i):
        return f"{200 + i % 700} {100 + i % 800} {1000 + i % 9000}"

    key = "a1b2c3d4e5f6a7b8c9d0e1f2"
    texts = [f"Please call and dial {phone(i)} today" for i in range(60)] + [f"The invoice says lot {phone(i)} again" for i in range(60)]
    texts += [f"the file {key}{i} was read" for i in range(30)] + [f"api_key = '{key}{i}'" for i in range(30)]
    texts += [f"Released on 12.03.19{50 + i}." for i in range(40)] + [f"She was born on 12.03.19{50 + i}." for i in range(20)]
    checks = {
        "dial 345 678 9012": [("phone", "345 678 9012")],             # no labeler votes: the word before decides
        "lot 345 678 9012": [],
        "secret token " + key: [("secret", key)],
        "file " + key: [],
        "born 1971-02-03, moved on 1999-04-05 to another town and a new house": [("birth", "1971-02-03")],
        "pay to DE89 3704 0044 0532 0130 00": [("account", "DE89 3704 0044 0532 0130 00")],
        "pay to DE88 3704 0044 0532 0130 00": [],                      # wrong check digits
        "joe.doe (at) example.org or ann at example dot org": [("email", "joe.doe (at) example.org"), ("email", "ann at example dot org")],
        "server 2001:db8::8a2e:370:7334 at 12:30:45": [("ip", "2001:db8::8a2e:370:7334")],
    }
    rows = list(enumerate([*texts, *checks, "joe@example.org, 10.0.0.1 and 10.0.0.2"]))
    found = personal_data.personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    spans = {rows[r["doc_id"]][1]: [(s["kind"], s["start"], s["end"]) for s in r["spans"]] for r in found.collect()}
    assert {t: [(k, t[a:b]) for k, a, b in spans[t]] for t in checks} == checks
