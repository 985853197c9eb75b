"""Text quality by naive Bayes support vectors.

A text is the set of its character n-grams, of n-grams over its character classes, which show
shouting, symbol noise and tables whatever the words, and of marks for words said again at once.
Each indicator is scaled by how much likelier it is in good texts than in poor ones (a smoothed log
ratio of counts), and a linear hinge-loss model is fitted to the scaled indicators by dual
coordinate descent. A logistic curve, fitted to texts the model did not see, turns margins into
probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcraft.llm.common import drawn_pieces

BUCKETS = 1 << 18
SAMPLE_TEXTS = 6000
MAX_CHARS = 50_000
SLICE = 1 << 20
MIX = np.uint64(0x9E3779B97F4A7C15)
PASSES = 12
COST = 0.05
SMOOTHING = 1.0


def _class_of(byte: int) -> int:
    char = chr(byte)
    return ord("a" if byte >= 0x80 or char.islower() else "A" if char.isupper() else "0" if char.isdigit() else
               " " if char in "\t\r\v\f " else char)


CLASSES = bytes(map(_class_of, range(256)))
MERGED = np.isin(np.arange(256), np.frombuffer(b"aA0 ", np.uint8))


def _hashes(codes: np.ndarray, orders: int, salt: int) -> Iterator[np.ndarray]:
    grams = codes = codes.astype(np.uint64) + np.uint64(salt)
    for n in range(1, orders + 1):
        yield (grams * MIX >> np.uint64(64 - 18)).astype(np.int64)
        if len(grams) < 2:
            return
        grams = grams[:-1] * MIX + codes[n:]


def indicators(text: str | None, seen: np.ndarray | None = None) -> np.ndarray:
    """Sorted numbers of the indicators that a text has. ``seen`` is a scratch array of BUCKETS false values."""
    seen = np.zeros(BUCKETS, bool) if seen is None else seen
    data = (text or "").encode("utf-8", "surrogatepass")
    for at in range(0, len(data), SLICE):
        part = data[at: at + SLICE]
        classes = np.frombuffer(part.translate(CLASSES), np.uint8)
        changes = np.concatenate(([True], (classes[1:] != classes[:-1]) | ~MERGED[classes[1:]]))
        for codes, orders, salt in ((np.frombuffer(part.lower(), np.uint8), 3, 1000), (classes[changes], 5, 2000)):
            for h in _hashes(codes, orders, salt):
                seen[h] = True
    words, again = data.split(), 0
    for same in map(bytes.__eq__, words[1:], words):
        again = again + 1 if same else 0
        if 0 < again < 4:
            seen[again] = True
    found = np.flatnonzero(seen)
    seen[found] = False
    return found


def fit(texts: list[str], good: np.ndarray) -> tuple[np.ndarray, float, float]:
    """Weights by indicator, and slope and shift of the logistic curve. Every fourth text fits only the curve."""
    rows, sign = [indicators(t) for t in texts], np.where(good, 1.0, -1.0)
    if not (good.any() and (~good).any()):
        return np.zeros(BUCKETS, np.float32), 0.0, 6.0 if good.any() else -6.0 if len(good) else 0.0
    train, held = [i for i in range(len(rows)) if i % 4], [i for i in range(len(rows)) if not i % 4]
    counts = {s: SMOOTHING + np.bincount(np.concatenate([rows[i] for i in train if sign[i] == s] or [np.zeros(0, int)]),
                                         minlength=BUCKETS) for s in (1.0, -1.0)}
    ratio = np.log(counts[1.0] / counts[1.0].sum()) - np.log(counts[-1.0] / counts[-1.0].sum())
    weights = dual_descent([rows[i] for i in train], sign[train], ratio) * ratio
    margins = np.array([weights[rows[i]].sum() for i in held])
    slope, shift = logistic(margins, good[held])
    return weights.astype(np.float32), slope, shift


def dual_descent(rows: list[np.ndarray], sign: np.ndarray, scale: np.ndarray, cost: float = COST) -> np.ndarray:
    """Weights of a linear hinge-loss model with an L2 penalty, one dual variable at a time (Hsieh et al., 2008)."""
    weights, dual, order = np.zeros(len(scale)), np.zeros(len(rows)), np.random.default_rng(0)
    norms = [max(float((scale[r] ** 2).sum()), 1e-9) for r in rows]
    for _ in range(PASSES):
        for i in order.permutation(len(rows)):
            slope = sign[i] * float(weights[rows[i]] @ scale[rows[i]]) - 1
            moved = min(max(dual[i] - slope / norms[i], 0.0), cost)
            if moved != dual[i]:
                weights[rows[i]] += (moved - dual[i]) * sign[i] * scale[rows[i]]
                dual[i] = moved
    return weights


def logistic(margins: np.ndarray, good: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and shift of P(good) = 1 / (1 + exp(-slope * margin - shift)), by damped Newton steps with a light penalty."""
    x, at = np.stack([margins, np.ones(len(margins))], axis=1), np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        slope = x.T @ (p - good) + 1e-2 * at
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2)
        at = at - np.clip(np.linalg.solve(curve, slope), -2, 2)
    return float(at[0]), float(at[1])


def learn(docs: DataFrame, labels: DataFrame, label: str = "quality", doc_id: str = "doc_id", text: str = "text",
          sample_texts: int = SAMPLE_TEXTS) -> tuple[np.ndarray, float, float]:
    """Fit on about ``sample_texts`` labelled texts; of those over MAX_CHARS, on pieces of that length."""
    labels = labels.select(F.col(doc_id).alias("_id"), (F.col(label) == 1).alias("_good")).where(
        "_id IS NOT NULL AND _good IS NOT NULL")
    share = sample_texts / max(labels.count(), 1)
    # Twice the labels needed, at most 2 * sample_texts or so, go to the texts; then every second piece is drawn.
    drawn = labels.where(F.pmod(F.xxhash64("_id"), F.lit(1 << 30)) < int(2 * share * (1 << 30))).distinct()
    texts = docs.select(F.col(doc_id).alias("_id"), F.coalesce(text, F.lit("")).alias("_text")).join(F.broadcast(drawn), "_id")
    pieces = texts.agg(F.sum(F.greatest(F.ceil(F.length("_text") / MAX_CHARS), F.lit(1)))).first()[0] or 1
    sample = drawn_pieces(texts, F.lit(sample_texts / pieces), MAX_CHARS).toPandas().sort_values(["_text", "_good"])
    return fit(sample["_text"].tolist(), sample["_good"].to_numpy(bool))


def scores(docs: DataFrame, model: tuple[np.ndarray, float, float], doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: ``doc_id`` and ``score``, the chance that the text is good (0 to 1).

    A null text equals an empty one: it has no indicators and the score of margin 0. Very long texts are
    read whole. Repeated rows get equal scores. An empty table gives an empty result.
    """

    @F.pandas_udf("double")
    def chance(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        (weights, slope, shift), seen = model, np.zeros(BUCKETS, bool)
        for texts in batches:
            margins = np.array([weights[indicators(t, seen)].sum(dtype=np.float64) for t in texts])
            yield pd.Series(1 / (1 + np.exp(-np.clip(slope * margins + shift, -30, 30))))

    return docs.select(F.col(doc_id).alias("doc_id"), chance(F.col(text)).alias("score"))
