"""Rule statistics of texts, and robust outliers among them.

Each text gets counts that simple rules use. The counts become a vector of five roughly symmetric
figures. For every language and source the minimum covariance determinant of these vectors is
estimated: from robust starting values, a few steps keep the three quarters of the texts that lie
nearest and recompute their mean and covariance. Each step is one aggregation over all texts. A small
group says little about its spread, so its covariance is blended with the one within all groups, the
more the smaller it is. Texts whose Mahalanobis distance is beyond the cut are outliers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcraft.llm.common import pin, small

SYMBOLS = b"#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
FIGURES = 5
# Least standard deviation of each figure: differences below it say nothing about quality.
FLOOR = (0.5, 0.5, 0.5, 0.1, 0.1)
STEPS = 5
NEAREST = 0.75
# The covariance within all groups counts as much as this many texts of the group.
SHARED_DOCS = 100
# With five degrees of freedom, the chi-square median, and a cut that about one in a billion exceeds.
MIDDLE = 4.351
CUT = 50.0
PAIRS = [(i, j) for i in range(FIGURES) for j in range(i, FIGURES)]


def count_text(text: str | None) -> tuple[int, int, int, int, int]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of a text; null has no words."""
    text = text or ""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    lines = [x for x in data.split(b"\n") if x.strip()]
    spaces = len(data) - sum(map(len, words))
    return (len(words), len(text) - spaces, len(data) - len(data.translate(None, SYMBOLS)), len(lines) - len(set(lines)),
            repeated_words(words))


def repeated_words(words: list[bytes]) -> int:
    """Words that stand in a window of three words that occurs more than once, its first occurrence included."""
    if len(words) < 4:
        return 0
    known: dict[bytes, int] = {}
    ids = np.fromiter((known.setdefault(w, len(known)) for w in words), np.int64, len(words))
    pairs = np.unique(ids[:-1] * len(known) + ids[1:], return_inverse=True)[1]
    _, window, times = np.unique(pairs[:-1] * len(known) + ids[2:], return_inverse=True, return_counts=True)
    again, covered = times[window] > 1, np.zeros(len(words), bool)
    for i in range(3):
        covered[i: len(words) - 2 + i] |= again
    return int(covered.sum())


def statistics(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", groups=("lang", "source")) -> DataFrame:
    """``doc_id``, the columns of COUNTS, and the group columns as ``grp0``, ``grp1`` and so on."""
    kinds = ", ".join(f"{c} long" for c in COUNTS)

    @F.pandas_udf(kinds)
    def count(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([count_text(t) for t in texts], columns=COUNTS, dtype="int64")

    own = [F.col(g).cast("string").alias(f"grp{i}") for i, g in enumerate(groups)]
    return docs.select(F.col(doc_id).alias("doc_id"), *own, count(F.col(text)).alias("_c")).select(
        "doc_id", *[f"grp{i}" for i in range(len(groups))], "_c.*")


def figures() -> list[Column]:
    """The vector: log length, word length, log symbols per hundred words, shares of repeated lines and words."""
    words = F.greatest("n_words", F.lit(1))
    return [F.log1p("n_words"), F.col("word_chars") / words, F.log1p(100 * F.col("n_symbols") / words),
            F.sqrt(F.col("n_dup_lines") / words), F.col("n_repeat_words") / words]


def _distance() -> Column:
    """Squared Mahalanobis distance of f0.. from a group's centre m0.. with its precision matrix p0.. ."""
    y = [F.col(f"f{i}") - F.col(f"m{i}") for i in range(FIGURES)]
    return sum(((1 if i == j else 2) * F.col(f"p{k}") * y[i] * y[j] for k, (i, j) in enumerate(PAIRS)), F.lit(0.0))


def _estimate(moments: DataFrame, groups: list[str]) -> DataFrame:
    """Centre and precision of each group from the sums of its nearest texts, taken around the old centre. Pin ``moments``."""
    within = moments.agg(F.sum("_n"), *[F.sum(F.col(f"_q{k}") - F.col(f"_s{i}") * F.col(f"_s{j}") / F.col("_n"))
                                        for k, (i, j) in enumerate(PAIRS)]).first()
    shared = [(x or 0.0) / (within[0] or 1) for x in within[1:]]
    kinds = [f"{f.name} {f.dataType.simpleString()}" for f in moments.schema if f.name in [*groups, "docs"]]
    kinds += [f"m{i} double" for i in range(FIGURES)] + [f"p{k} double" for k in range(len(PAIRS))]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            n = pdf["_n"].to_numpy(float)[:, None]
            shift = pdf[[f"_s{i}" for i in range(FIGURES)]].to_numpy(float) / n
            cov = np.empty((len(pdf), FIGURES, FIGURES))
            for k, (i, j) in enumerate(PAIRS):
                own = pdf[f"_q{k}"].to_numpy(float) - n[:, 0] * shift[:, i] * shift[:, j]
                cov[:, i, j] = cov[:, j, i] = (own + SHARED_DOCS * shared[k]) / (n[:, 0] + SHARED_DOCS)
            # Where most texts agree exactly, the floor stands in for a variance of zero.
            inverse = np.linalg.inv(cov + np.diag(np.square(FLOOR)))
            out = pdf[[*groups, "docs"]].copy()
            for i in range(FIGURES):
                out[f"m{i}"] = pdf[f"m{i}"] + shift[:, i]
            for k, (i, j) in enumerate(PAIRS):
                out[f"p{k}"] = inverse[:, i, j]
            yield out

    return moments.mapInPandas(run, ", ".join(kinds))


def outliers(stats: DataFrame, cut: float = CUT) -> DataFrame:
    """Add ``distance`` to a pinned table of statistics: the squared robust distance, and ``outlier``, if it is over ``cut``.

    Texts without words are left out of the estimates. A null language or source is a group like any other.
    A text that is alone in its group has distance 0.
    """
    groups = [c for c in stats.columns if c.startswith("grp")]
    named = stats.select("*", *[f.alias(f"f{i}") for i, f in enumerate(figures())])
    worded = named.where("n_words > 0").select(*groups, *[f"f{i}" for i in range(FIGURES)])
    state = worded.groupBy(*groups).agg(F.count(F.lit(1)).alias("docs"), *[
        F.percentile_approx(f"f{i}", F.lit(0.5)).cast("double").alias(f"m{i}") for i in range(FIGURES)])
    start = {(i, i): 1 / FLOOR[i] ** 2 for i in range(FIGURES)}
    state = pin(state.select("*", *[F.lit(float(start.get(x, 0))).alias(f"p{k}") for k, x in enumerate(PAIRS)]))
    for _ in range(STEPS):
        placed = _with_state(worded, state, groups).withColumn("_d", _distance())
        limits = pin(placed.groupBy(*groups).agg(F.percentile_approx("_d", F.lit(NEAREST), F.lit(1000)).alias("_limit")))
        near = _with_state(placed, limits, groups).where("_d <= _limit")
        y = [F.col(f"f{i}") - F.col(f"m{i}") for i in range(FIGURES)]
        state = pin(_estimate(pin(near.groupBy(*groups).agg(
            F.count(F.lit(1)).alias("_n"), F.first("docs").alias("docs"), *[F.first(f"m{i}").alias(f"m{i}") for i in range(FIGURES)],
            *[F.sum(v).alias(f"_s{i}") for i, v in enumerate(y)],
            *[F.sum(y[i] * y[j]).alias(f"_q{k}") for k, (i, j) in enumerate(PAIRS)])), groups))
    # The nearest texts understate the spread; the median distance tells by how much, blended like the covariance.
    medians = pin(_with_state(worded, state, groups).groupBy(*groups).agg(
        F.percentile_approx(_distance(), F.lit(0.5), F.lit(1000)).alias("_median"), F.count(F.lit(1)).alias("_docs")))
    middle = medians.agg(F.percentile("_median", F.lit(0.5), F.col("_docs"))).first()[0] or 0.0
    median = (F.col("_docs") * F.col("_median") + SHARED_DOCS * middle) / (F.col("_docs") + SHARED_DOCS)
    final = pin(_with_state(state, medians, groups).withColumn(
        "_scale", F.least(MIDDLE / F.greatest(median, F.lit(1e-9)), F.lit(1.0))).drop("_median", "_docs", "docs"))
    distance = F.when(F.col("n_words") > 0, _distance() * F.col("_scale"))
    return _with_state(named, final, groups, "left").select(*stats.columns, distance.alias("distance")).withColumn(
        "outlier", F.coalesce(F.col("distance") > cut, F.lit(False)))


def _with_state(rows: DataFrame, state: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join a pinned table of one row per group; null keys match."""
    renamed = state.withColumnsRenamed({k: f"_k_{k}" for k in keys})
    same = [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in keys]
    condition = same[0]
    for s in same[1:]:
        condition &= s
    return rows.join(small(renamed), condition, how).drop(*[f"_k_{k}" for k in keys])
