"""Runs of repeated phrases against a search over every period. All texts are made up for the tests."""

import random

import pytest

from panelcraft.llm.periodic_runs import find_runs, periodic_runs, run_summary, without_repeats


def _by_every_period(words, repeats=4, shortest=6):
    found = {}
    for q in range(1, len(words) // repeats + 1):
        i = 0
        while i < len(words) - q:
            j = i
            while j < len(words) - q and words[j] == words[j + q]:
                j += 1
            if j - i + q >= max(shortest, repeats * q):
                found.setdefault((i, j - i + q), q)
            i = max(j, i + 1)
    return sorted((a, n, q) for (a, n), q in found.items())


def _text(rng):
    words = [rng.randrange(rng.choice([1, 2, 3, 9])) for _ in range(rng.randrange(60))]
    for _ in range(rng.randrange(3)):
        phrase = [rng.randrange(4) for _ in range(rng.randint(1, 12))]
        at = rng.randint(0, len(words))
        words[at:at] = (phrase * 9)[: rng.randint(len(phrase), 9 * len(phrase))]
    return words


@pytest.mark.parametrize("repeats, shortest", [(4, 6), (5, 1), (4, 30)])
def test_runs_equal_a_search_over_every_period(repeats, shortest):
    rng = random.Random(repeats + shortest)
    for _ in range(60):
        texts = [_text(rng) for _ in range(20)]
        assert find_runs(texts, repeats, shortest) == [_by_every_period(t, repeats, shortest) for t in texts]


def test_long_runs_and_nested_ones():
    rng = random.Random(3)
    unique = [f"u{i}" for i in range(50_000)]
    phrase = ["a"] * 8 + ["b", "c"] * 5 + [f"w{rng.randrange(2000)}" for _ in range(9000)]
    runs = find_runs([unique + phrase * 5, ["x"] * 100_000, []])
    assert (50_000, 5 * len(phrase), len(phrase)) in runs[0] and (50_000, 8, 1) in runs[0]
    assert sum(q == 2 for _, _, q in runs[0]) == 5
    assert runs[1:] == [[(0, 100_000, 1)], []]
    assert without_repeats(list("aaaaaab"), find_runs(["aaaaaab"])[0]) == ["a", "b"]


def test_rows_of_odd_texts(spark):
    rows = [(1, "go on\tgo  on go on go on. é", "k"), (1, "go on\tgo  on go on go on. é", "k"), (2, None, None), (3, " \n", ""),
            (None, "la " * 7, "k"), (2**60 + 1, "one\u00a0two", "k")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = sorted(periodic_runs(frame).collect(), key=lambda r: str(r["doc_id"]))
    assert [(r["doc_id"], r["n_words"], [tuple(x) for x in r["runs"]], r["text"]) for r in got] == [
        (1, 9, [], "go on go on go on go on. é"), (1, 9, [], "go on go on go on go on. é"), (2**60 + 1, 1, [], "one\u00a0two"),
        (2, 0, [], ""), (3, 0, [], ""), (None, 7, [(0, 7, 1)], "la")]
    summary = {r["doc_id"]: r for r in run_summary(periodic_runs(frame)).collect()}
    assert summary[None][1:6] == (1, 0, 7, 1, 7000) and summary[2][1:6] == (0, None, None, None, None)
    assert run_summary(periodic_runs(frame.limit(0))).count() == 0
