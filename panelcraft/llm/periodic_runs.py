"""Stretches of text that repeat one phrase over and over, found through a grammar of each text.

A run is a maximal stretch of words that agree with the words ``period`` places on, for the smallest
such period, and that holds at least ``repeats`` periods. Words too rare for that cut the text into
stretches first. Re-Pair then writes each stretch as a grammar: in rounds, every pair of neighbouring
symbols that occurs more often than the pairs it overlaps becomes a new symbol; what repeats no more is
paired up evenly, so that one symbol stands for the whole stretch. The smallest symbol around a run has
its middle inside the run. So the runs across each symbol's middle are worked out once, at the first
place it stands for, and moved to all its other places; of overlapping finds the largest stays.

Periods across a middle come from equal word sequences: a sequence of at least a period's length comes
back, inside a run, after exactly that period. Sequences of 1, 2, 4, ... words serve periods up to
their length.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Texts are read together until they have so many words.
CHUNK_WORDS = 1_000_000
FOUND = "n_words long, runs array<struct<start: long, length: long, period: long>>, text string"


class Grammar(NamedTuple):
    """Symbols below ``words`` are words; symbol ``words + i`` stands for ``left[i]`` and then ``right[i]``."""

    words: int
    left: np.ndarray
    right: np.ndarray
    size: np.ndarray  # words that each symbol stands for
    first: np.ndarray  # the first place of each symbol in the text


def frequent_stretches(ids: np.ndarray, repeats: int, shortest: int) -> Iterator[tuple[int, int]]:
    """Start and end of the stretches that may hold runs: all their words occur ``repeats`` times there.

    Cutting a stretch makes other words rare. Three passes find most cuts; further ones would only save time.
    """
    where = np.flatnonzero(np.bincount(ids)[ids] >= repeats)
    for _ in range(3):
        if not len(where):
            return
        stretch = np.cumsum(np.concatenate(([False], where[1:] - where[:-1] != 1)))
        long = np.bincount(stretch)[stretch] >= shortest
        where, stretch = where[long], stretch[long]
        if not len(where):
            return
        _, which, counts = np.unique(stretch * (len(ids) + 1) + ids[where], return_inverse=True, return_counts=True)
        if counts.min() >= repeats:
            break
        where = where[counts[which] >= repeats]
    for part in np.split(where, np.flatnonzero(np.diff(where) != 1) + 1):
        if len(part) >= shortest:
            yield int(part[0]), int(part[-1]) + 1


def _chosen_pairs(pairs: np.ndarray) -> np.ndarray:
    """Places of the pairs to replace in this round: no two overlap."""
    _, which, counts = np.unique(pairs, return_inverse=True, return_counts=True)
    if counts.max() < 2:
        return np.arange(0, len(pairs), 2)
    rank = counts[which] * len(counts) + which
    # Equal pairs that overlap, as in "a a a a", count as one stretch, of which every other pair is taken.
    starts = np.flatnonzero(np.diff(rank, prepend=-1))
    ranks = rank[starts]
    padded = np.concatenate(([-1], ranks, [-1]))
    top = (ranks > padded[:-2]) & (ranks > padded[2:]) & (counts[which[starts]] > 1)
    stretch = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(pairs)))
    return np.flatnonzero(top[stretch] & ((np.arange(len(pairs)) - starts[stretch]) % 2 == 0))


def re_pair(ids: np.ndarray) -> Grammar:
    """The grammar of a sequence of words numbered from 0; its last symbol stands for the whole sequence."""
    words = int(ids.max()) + 1
    symbols, place, total = ids.astype(np.int64), np.arange(len(ids)), words
    left, right, sizes, first = [], [], [np.ones(words, np.int64)], [np.zeros(words, np.int64)]
    size = sizes[0]
    while len(symbols) > 1:
        at = _chosen_pairs(symbols[:-1] * total + symbols[1:])
        new, earliest, which = np.unique(symbols[at] * total + symbols[at + 1], return_index=True, return_inverse=True)
        left.append(new // total)
        right.append(new % total)
        first.append(place[at[earliest]])
        size = np.concatenate((size, size[left[-1]] + size[right[-1]]))
        symbols[at] = total + which
        symbols, place = np.delete(symbols, at + 1), np.delete(place, at + 1)
        total += len(new)
    none = [np.zeros(0, np.int64)]
    return Grammar(words, np.concatenate(left or none), np.concatenate(right or none), size, np.concatenate(first))


def _widest(ids: np.ndarray, start: int, end: int, period: int, low: int, high: int) -> tuple[int, int]:
    """Widen ``start`` to ``end``, whose words agree with those ``period`` on, as far as that holds within ``low`` to ``high``."""
    step = 32
    while start > low:
        a = max(start - step, low)
        differ = np.flatnonzero(ids[a:start] != ids[a + period: start + period])
        start, step = (a + int(differ[-1]) + 1, 0) if len(differ) else (a, 2 * step)
        if not step:
            break
    step = 32
    while end + period < high:
        b = min(end + step, high - period)
        differ = np.flatnonzero(ids[end:b] != ids[end + period: b + period])
        end, step = (end + int(differ[0]), 0) if len(differ) else (b, 2 * step)
        if not step:
            break
    return start, end + period


def _runs_across_middles(ids: np.ndarray, grammar: Grammar, repeats: int, shortest: int, longest: int) -> dict[int, set]:
    """Runs (offset, length, period) within the text of each symbol that reach across the middle of the symbol.

    No run is longer than ``longest``.
    """
    n, found = len(ids), {}
    rules = np.arange(grammar.words, len(grammar.size))
    low = grammar.first[rules]
    middle, high = low + grammar.size[grammar.left], low + grammar.size[rules]
    names, m = ids.astype(np.int64), 1
    while True:
        # Sequences of m words serve periods above m / 2, so only symbols of enough words can hold such runs.
        wide = high - low >= max(shortest, repeats * (m // 2 + 1))
        rules, low, middle, high = rules[wide], low[wide], middle[wide], high[wide]
        if not len(rules):
            return found
        order = np.argsort(names, kind="stable")
        gaps = np.where(names[order[1:]] == names[order[:-1]], order[1:] - order[:-1], 0)
        back = np.zeros((2, len(names)), np.int64)  # words to the same sequence before and after, 0 without one
        back[0, order[1:]], back[1, order[:-1]] = -gaps, gaps
        for at in (middle, middle - m):
            whole = np.flatnonzero((at >= low) & (at + m <= high))
            step = back[:, at[whole]]
            period, other = np.abs(step), at[whole] + step
            fits = (2 * period > m) & (period <= m) & (other >= low[whole]) & (other + m <= high[whole])
            for side, i in zip(*(x.tolist() for x in np.nonzero(fits))):
                q, start, i = int(period[side, i]), int(min(at[whole[i]], other[side, i])), whole[i]
                a, b, runs = int(low[i]), int(high[i]), found.get(int(rules[i]), ())
                if b - a < repeats * q or any(p == q and a + s <= start < a + s + n - q for s, n, p in runs):
                    continue
                start, end = _widest(ids, start, start + m, q, a, b)
                if end - start >= max(shortest, repeats * q) and start < middle[i] < end:
                    found.setdefault(int(rules[i]), set()).add((start - a, end - start, q))
        if repeats * (m + 1) > longest:
            return found
        _, names = np.unique(names[:-m] * (n + 1) + names[m:], return_inverse=True)
        m *= 2


def _at_all_places(grammar: Grammar, found: dict[int, set], shortest: int) -> Iterator[tuple[int, int, int]]:
    """The runs of each symbol at every place that the symbol stands for in the text."""
    has = np.zeros(len(grammar.size), bool)
    has[list(found)] = True
    symbols, places = np.array([len(grammar.size) - 1]), np.array([0])
    while len(symbols):
        for symbol, place in zip(symbols[has[symbols]].tolist(), places[has[symbols]].tolist()):
            yield from ((place + offset, length, period) for offset, length, period in found[symbol])
        left, right = grammar.left[symbols - grammar.words], grammar.right[symbols - grammar.words]
        symbols, places = np.concatenate((left, right)), np.concatenate((places, places + grammar.size[left]))
        wide = grammar.size[symbols] >= max(shortest, 2)
        symbols, places = symbols[wide], places[wide]


def find_runs(texts: list[list], repeats: int = 4, shortest: int = 6) -> list[list[tuple[int, int, int]]]:
    """The runs (start, length, period) of each list of words, by start, then period.

    A run has at least ``repeats`` (4 or more) periods and ``shortest`` words. The texts share one grammar,
    in which words of their own keep them apart.
    """
    if repeats < 4:
        raise ValueError("periods are found by four repeats or more")
    parts, origin, at, used = [], [], [0], 0
    for i, words in enumerate(texts):
        if len(words) < shortest:
            continue
        numbers = {w: k for k, w in enumerate(dict.fromkeys(words))}
        ids = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
        for start, end in frequent_stretches(ids, repeats, shortest):
            parts += [ids[start:end] + used, [used + len(numbers)]]
            origin.append((i, start))
            at.append(at[-1] + end - start + 1)
            used += len(numbers) + 1
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    if not parts:
        return runs
    joined = np.unique(np.concatenate(parts), return_inverse=True)[1]
    grammar, reach = re_pair(joined), {}
    found = _runs_across_middles(joined, grammar, repeats, shortest, max(b - a - 1 for a, b in zip(at, at[1:])))
    # A part of a run, found where a symbol ends inside it, lies within the whole run of the same period.
    for a, length, q in sorted(_at_all_places(grammar, found, shortest), key=lambda r: (r[0], -r[1], r[2])):
        if a + length > reach.get(q, 0):
            reach[q] = a + length
            part = bisect_right(at, a) - 1
            text, start = origin[part]
            runs[text].append((start + a - at[part], length, q))
    return [sorted(r, key=lambda r: (r[0], r[2])) for r in runs]


def without_repeats(words: list, runs: list[tuple[int, int, int]]) -> list:
    """The words without those that a run contains after its first period."""
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period: start + length] = False
    return [w for w, k in zip(words, kept.tolist()) if k] if runs else words


def periodic_runs(docs: DataFrame, repeats: int = 4, shortest: int = 6, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: ``doc_id``, ``n_words``, ``runs`` and ``text`` with every run cut to its first period.

    Words are what ASCII white space separates; the returned text joins them by one space. ``runs`` is
    sorted by start, then period. Null and empty texts have no words and no runs. Very long texts are
    read whole; memory grows with one text. Rows that repeat an id are read one by one. An empty table
    gives an empty result.
    """

    @F.pandas_udf(FOUND)
    def find(texts: pd.Series) -> pd.DataFrame:
        rows, held, size = [], [], 0
        for i, value in enumerate(texts, 1):
            held.append((value or "").encode("utf-8", "surrogatepass").split())
            size += len(held[-1])
            if size >= CHUNK_WORDS or i == len(texts):
                for words, runs in zip(held, find_runs(held, repeats, shortest)):
                    rows.append((len(words), [{"start": a, "length": n, "period": q} for a, n, q in runs],
                                 b" ".join(without_repeats(words, runs)).decode("utf-8", "surrogatepass")))
                held, size = [], 0
        return pd.DataFrame(rows, columns=["n_words", "runs", "text"])

    return docs.select(F.col(doc_id).alias("doc_id"), find(text).alias("_found")).select("doc_id", "_found.*")


def run_summary(found: DataFrame) -> DataFrame:
    """One row per text: its number of runs, the longest run, and digests of all runs and of the shortened text.

    Of equally long runs the one that starts first counts, then the one of the smaller period; without
    runs its columns are null.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    found = found.select("*", longest.alias("_longest"))
    length, period = F.col("_longest.length"), -F.col("_longest.col3")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("_longest.col2")).alias("start"), length.alias("length"),
        period.alias("period"), F.expr("1000 * _longest.length DIV -_longest.col3").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda x: F.concat(x, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"))
