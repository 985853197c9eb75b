"""Language identification with interpolated Kneser-Ney character models.

Texts are reduced to lower-case letters, with one space for anything between them. Each language
has a model of its character n-grams; the models share one table per order, sorted by n-gram hash,
with a column of log-probabilities per language, so a position is looked up once for all languages.
The language with the lowest cross-entropy per character wins. A text is rejected if even that is
well above what texts of the language had that the models did not see.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcraft.llm.common import drawn_pieces

ORDER = 4
DISCOUNT = 0.75
# Training texts per language; a third of them calibrate. Texts longer than MAX_CHARS are drawn in pieces of that length.
SAMPLE_TEXTS = 900
MAX_CHARS = 20_000
SLICE = 1 << 20
MIX = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(MIX), -1, 1 << 64))
UNKNOWN = "und"
# Characters that an unseen character may be; letters from which a text counts as long; room beyond the calibration texts.
ALPHABET = 2000
LONG = 400
SLACK = 3.0


def letters(text: str) -> np.ndarray:
    """Code points of the lower-case letters, with 0 for each run of other characters and at both ends."""
    codes = np.frombuffer(f" {text} ".lower().encode("utf-32-le", "surrogatepass"), "<u4")
    codes = np.where(_letter_table()[codes], codes, 0)
    return codes[np.concatenate(([True], (codes[1:] != 0) | (codes[:-1] != 0)))]


_LETTERS: list[np.ndarray] = []


def _letter_table() -> np.ndarray:
    if not _LETTERS:
        _LETTERS.append(np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000))
    return _LETTERS[0]


def ngrams(codes: np.ndarray) -> list[np.ndarray]:
    """For each order from 1, a hash of the n-gram that ends at each character: context * MIX + last character.

    The text is led in by spaces, so that every character has a full context.
    """
    codes = np.concatenate((np.zeros(ORDER - 1, np.uint64), codes.astype(np.uint64))) + np.uint64(1)
    hashes = [codes]
    for n in range(1, ORDER):
        hashes.append(hashes[-1][:-1] * MIX + codes[n:])
    return [h[len(h) - (len(codes) - ORDER + 1):] for h in hashes]


@dataclass
class Models:
    """``keys[n]`` are sorted hashes of the n-grams of order n + 1, ``logs[n]`` their log-probabilities by language.

    ``context[n]`` and ``backoff[n]`` hold the log-weight that an unseen continuation of a context passes to
    the next lower order. By language, ``usual`` is the cross-entropy of unseen texts and ``slack`` how far a
    text may exceed it, times the root of its length.
    """

    languages: list[str]
    keys: list[np.ndarray]
    logs: list[np.ndarray]
    context: list[np.ndarray]
    backoff: list[np.ndarray]
    unseen: np.ndarray
    usual: np.ndarray | None = None
    slack: np.ndarray | None = None
    sharpness: float = 1.0

    def entropies(self, text: str) -> tuple[np.ndarray, int]:
        """Cross-entropy per character in nats by language, and the number of letters."""
        codes, total = letters(text), np.zeros(len(self.languages))
        for at in range(0, len(codes), SLICE):
            grams = ngrams(codes[at: at + SLICE])
            for n in range(ORDER - 1, -1, -1):
                place, found = _find(self.keys[n], grams[n])
                total += self.logs[n][place[found]].sum(axis=0, dtype=np.float64)
                missing = ~found
                if not missing.any():
                    break
                if n == 0:
                    total += missing.sum() * self.unseen
                    break
                place, found = _find(self.context[n], _context(grams[n][missing], grams[0][missing]))
                total += self.backoff[n][place[found]].sum(axis=0, dtype=np.float64)
                grams = [g[missing] for g in grams]
        return -total / max(len(codes), 1), int((codes != 0).sum())

    def identify(self, text: str | None) -> tuple[str, float, bool]:
        """Language, its share among the languages (0 to 1), and whether the text is rejected."""
        if not self.languages or not text:
            return UNKNOWN, 0.0, True
        entropy, count = self.entropies(text)
        if not count:
            return UNKNOWN, 0.0, True
        best = int(entropy.argmin())
        share = 1 / np.exp(np.clip(self.sharpness * (entropy[best] - entropy), -700, 0)).sum()
        excess = (entropy[best] - self.usual[best]) * np.sqrt(min(count, LONG))
        return self.languages[best], float(share), bool(excess > self.slack[best])


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(keys):
        return np.zeros(len(wanted), int), np.zeros(len(wanted), bool)
    place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return place, keys[place] == wanted


def _context(ngram: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Hash of the n-gram without its last character."""
    return (ngram - last) * INVERSE


def _statistics(texts: list[str]) -> list[pd.DataFrame]:
    """For each order from 1, the distinct n-grams: hash, count, hash of the next shorter suffix, context.

    Below the highest order the count is that of distinct characters before the n-gram.
    """
    grams = [ngrams(letters(t)) for t in texts]
    stacked = np.stack([np.concatenate([g[n] for g in grams]) for n in range(ORDER)], axis=1)
    out = []
    for n in range(ORDER - 1, -1, -1):
        keys, first, counts = np.unique(stacked[:, n], return_index=True, return_counts=True)
        stacked = stacked[first]
        out.append(pd.DataFrame({"key": keys, "count": counts, "suffix": stacked[:, max(n - 1, 0)],
                                 "context": _context(keys, stacked[:, 0])}))
    return out[::-1]


def fit(texts: dict[str, list[str]]) -> Models:
    """Models of the languages that have texts; every third text calibrates instead of being counted."""
    languages = sorted(k for k, v in texts.items() if v)
    if not languages:
        return Models([], [], [], [], [], np.zeros(0))
    counted = [_statistics([t for i, t in enumerate(texts[k]) if i % 3 or len(texts[k]) < 3]) for k in languages]
    keys, logs, context, backoff = [], [], [], []
    for n in range(ORDER):
        grams = pd.concat([c[n] for c in counted]).drop_duplicates("key").sort_values("key")
        leads = np.unique(grams["context"])
        chance, passed = np.empty((len(grams), len(languages))), np.ones((len(leads), len(languages)))
        if n == 0:
            lower = np.full(chance.shape, 1 / ALPHABET)
        else:
            lower = np.exp(logs[-1][np.searchsorted(keys[-1], grams["suffix"])].astype(float))
        for j, c in enumerate(counted):
            by = c[n].groupby("context")["count"].agg(["sum", "size"])
            total = by["sum"].reindex(leads).to_numpy()
            seen = ~np.isnan(total)
            passed[seen, j] = DISCOUNT * by["size"].to_numpy() / by["sum"].to_numpy()
            count = c[n].set_index("key")["count"].reindex(grams["key"]).fillna(0).to_numpy()
            at = np.searchsorted(leads, grams["context"])
            share = np.where(seen[at], np.maximum(count - DISCOUNT, 0) / np.where(seen[at], total[at], 1), 0)
            chance[:, j] = share + passed[at, j] * lower[:, j]
        keys.append(grams["key"].to_numpy())
        logs.append(np.log(chance).astype(np.float32))
        context.append(leads)
        backoff.append(np.log(passed).astype(np.float32))
    models = Models(languages, keys, logs, context, backoff, backoff[0][0] - np.log(ALPHABET))
    return _calibrate(models, texts)


def _calibrate(models: Models, texts: dict[str, list[str]]) -> Models:
    """Set the usual cross-entropy and the slack by language, and how sharply differences tell languages apart."""
    usual, slack, gaps = [], [], []
    for j, k in enumerate(models.languages):
        seen = [x for x in map(models.entropies, texts[k][::3]) if x[1]]
        own, root = np.array([e[j] for e, _ in seen]), np.sqrt([min(n, LONG) for _, n in seen])
        usual.append(np.median(own) if seen else 0.0)
        slack.append(SLACK * max(((own - usual[-1]) * root).max(), 1.0) if seen else np.inf)
        gaps += [e[j] - e for e, _ in seen]
    models.usual, models.slack = np.array(usual), np.array(slack)
    if gaps:
        models.sharpness = min((1.0, 3.0, 10.0, 30.0, 100.0), key=lambda s: sum(
            np.log(np.exp(np.clip(s * g, -50, 50)).sum()) for g in gaps))
    return models


def learn(docs: DataFrame, lang: str = "lang", doc_id: str = "doc_id", text: str = "text",
          sample_texts: int = SAMPLE_TEXTS) -> Models:
    """Fit on about ``sample_texts`` texts, or pieces of long texts, of each language."""
    labelled = docs.select(F.col(doc_id).alias("_id"), F.col(lang).alias("_lang"), F.col(text).alias("_text")).where(
        "_lang IS NOT NULL AND _text IS NOT NULL")
    pieces = F.sum(F.greatest(F.ceil(F.length("_text") / MAX_CHARS), F.lit(1)))
    counts = {r["_lang"]: r["n"] for r in labelled.groupBy("_lang").agg(pieces.alias("n")).collect()}
    if not counts:
        return fit({})
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, sample_texts / n)])
    sample = drawn_pieces(labelled, share[F.col("_lang")], MAX_CHARS).toPandas()
    return fit({k: sorted(v) for k, v in sample.groupby("_lang")["_text"]})


def identifier(models: Models) -> Callable:
    """A column function of a text: struct of ``lang_pred``, ``score`` and ``rejected``.

    A text without letters, null and empty ones included, is ``und`` with score 0 and rejected.
    """

    @F.pandas_udf("lang_pred string, score double, rejected boolean")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([models.identify(t) for t in texts], columns=["lang_pred", "score", "rejected"])

    return identify


def languages(docs: DataFrame, models: Models, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: ``doc_id``, ``lang_pred``, ``score``, ``rejected``.

    Very long texts are read whole. Of languages with equal cross-entropy the first by name counts. Repeated rows get
    equal results, and an empty table gives an empty result.
    """
    return docs.select(F.col(doc_id).alias("doc_id"), identifier(models)(F.col(text)).alias("_r")).select("doc_id", "_r.*")
