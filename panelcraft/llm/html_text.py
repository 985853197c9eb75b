"""Main text of web pages by a recurrent block labeller.

A page is read as a sequence of text blocks: the text between two tags that start or end a block,
with the path of tags, class and id words above it. A bidirectional LSTM reads hashed path words
and text words of all blocks and decides for each whether it belongs to the article, so a block is
judged in the light of the whole page. No page is labelled by hand: training pages are built from
the blocks of real ones whose markup says what they are (``article`` or ``main`` against ``nav``,
``aside``, ``footer`` and the like), laid out anew in the many ways in which sites name their parts.
"""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of the embedding table: path words first, then text words, of which a block takes the mean.
PATH_BUCKETS, WORD_BUCKETS = 1024, 2048
WORDS_WEIGHT = 0.1
HIDDEN = 24
SAMPLE_PAGES = 300
TRAINING_PAGES = 2400
PASSES = 6
BATCH = 256
# Blocks that are read at once, padding included; a page of more is read alone.
BATCH_BLOCKS = 250_000
# What a training page gives at most: blocks of either kind, and characters of each.
PAGE_BLOCKS, BLOCK_CHARS = 60, 400
# Browsers put elements below this depth beside each other.
DEEPEST = 512

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN_TAGS = "script style noscript template textarea select title svg iframe object"
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
CLOSES_P = frozenset("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr "
                     "main menu nav ol p pre section table ul".split())
# Start tags that end open elements, whose end tags may be left out: which ones, and the elements that they don't reach beyond.
ENDS = {
    "li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "option": ("option", "select datalist"),
    "td": ("td th", "tr table"), "th": ("td th", "tr table"), "tr": ("tr td th caption colgroup", "table thead tbody tfoot"),
    **dict.fromkeys(("thead", "tbody", "tfoot"), ("thead tbody tfoot tr td th caption colgroup", "table")),
}
ENDS = {tag: (frozenset(ended.split()), frozenset(within.split())) for tag, (ended, within) in ENDS.items()}
# Tags of parts that are not the article, unless they are around it.
ASIDE_TAGS = frozenset("head form button footer nav".split())
# Words by which markup names the article, and words for other parts.
ARTICLE = frozenset(("article", "main"))
BOILERPLATE = frozenset("nav footer aside header form menu ad ads advert".split())
# As in browsers, a quote in a tag counts only after "=", and a tag that never ends takes the rest of the page.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(" + HIDDEN_TAGS.replace(" ", "|") + r")\b[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]|=\s*\"[^\"]*\"|=\s*'[^']*'|=)*+)(?:>|\Z)", re.S | re.I)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
NAME_WORD = re.compile(r"[a-z]+")
# Pages without a match have no element that names the article.
NAMED = re.compile("article|main", re.I)
# Characters from which a block counts as running text where no markup tells.
LONG_BLOCK = 80


Path = tuple[tuple[str, ...], ...]
# A block's text, the elements around it from the outside, and their numbers in the page.
Block = tuple[str, Path, tuple[int, ...]]


def blocks(page: str | None) -> list[Block]:
    """The blocks of a page, with white space folded and character references decoded.

    An element is its tag, followed by the words of its class, id and role.
    """
    page, out, text, path, at, opened = page or "", [], [], [], 0, 0

    def close() -> None:
        joined = " ".join(html.unescape("".join(text)).split())
        if joined:
            out.append((joined, tuple(words for _, words, _ in path), tuple(number for _, _, number in path)))
        text.clear()

    for m in MARKUP.finditer(page):
        text.append(page[at: m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            if m[1]:
                text.append(" ")
            continue
        if tag not in INLINE:
            close()
        elif tag == "br":
            text.append(" ")
        if m[2]:
            depth = next((i for i in range(len(path) - 1, -1, -1) if path[i][0] == tag), None)
            if depth is not None:
                del path[depth:]
            continue
        if tag in CLOSES_P and (depth := next((i for i, e in enumerate(path) if e[0] == "p"), None)) is not None:
            del path[depth:]
        if tag in ENDS:
            ended, within = ENDS[tag]
            inner = next((i + 1 for i in range(len(path) - 1, -1, -1) if path[i][0] in within), 0)
            depth = next((i for i in range(inner, len(path)) if path[i][0] in ended), None)
            if depth is not None:
                del path[depth:]
        if tag not in VOID and not m[4].endswith("/"):
            names = " ".join("".join(x) for x in NAMES.findall(m[4])) if m[4] else ""
            del path[DEEPEST - 1:]
            path.append((tag, (tag, *NAME_WORD.findall(names.lower())), opened))
            opened += 1
    text.append(page[at:])
    close()
    return out


def _path_bucket(word: str) -> int:
    return zlib.crc32(word.encode()) % PATH_BUCKETS


def _word_bucket(word: str) -> int:
    return PATH_BUCKETS + zlib.crc32(word.encode("utf-8", "surrogatepass")) % WORD_BUCKETS


def _weights(rows: np.ndarray, sizes: list[int]) -> np.ndarray:
    """The weight of each row of the table in its block's input: path words count whole, text words by their mean."""
    is_word = rows >= PATH_BUCKETS
    words = np.add.reduceat(is_word.astype(np.int64), np.cumsum([0, *sizes[:-1]]))
    return np.where(is_word, WORDS_WEIGHT / np.maximum(np.repeat(words, sizes), 1), 1).astype(np.float32)[:, None]


def _sizes_inside(page: list[Block]) -> Counter:
    """Characters of text inside each element, without those of blocks that it holds directly."""
    inside = Counter()
    for text, _, numbers in page:
        for n in numbers[:-1]:
            inside[n] += len(text)
    return inside


class BlockReader:
    """Turns a page's blocks into index lists of an embedding table: path words, text words, and length and link marks.

    The words of elements around over half of the text have rows of their own: "nav" in the class of
    the page's body says something else than on a list of links.
    """

    def __init__(self):
        self.known: dict[tuple, list[int]] = {}
        self.words: dict[str, int] = {}

    def __call__(self, page: list[Block]) -> list[list[int]]:
        inside, half = _sizes_inside(page), sum(len(text) for text, _, _ in page) / 2
        return [self._path(path, sum(inside[n] > half for n in numbers[:-1])) + self._text(text) for text, path, numbers in page]

    def _path(self, path: Path, wide: int) -> list[int]:
        if (path, wide) not in self.known:
            if len(self.known) > 50_000:
                self.known.clear()
            words = {f"around {w}" for e in path[:wide] for w in e} | {w for e in path[wide:] for w in e}
            last = f"last {path[-1][-1] if path else ''}"
            self.known[path, wide] = [_path_bucket(w) for w in [*sorted(words), last]]
        return self.known[path, wide]

    def _text(self, text: str) -> list[int]:
        words = dict.fromkeys(text.lower().split())
        if len(self.words) > 500_000:
            self.words.clear()
        for w in words:
            if w not in self.words:
                self.words[w] = _word_bucket(w)
        return [_path_bucket(f"size {min(len(text), BLOCK_CHARS).bit_length()}"), *map(self.words.__getitem__, words)]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Labeller:
    """A bidirectional LSTM over summed embeddings, with a logistic output for each block."""

    def __init__(self, seed: int = 0):
        rng, h = np.random.default_rng(seed), HIDDEN
        self.p = {"E": rng.normal(0, 0.1, (PATH_BUCKETS + WORD_BUCKETS, h)), "out": rng.normal(0, 0.1, 2 * h), "b": np.zeros(1)}
        for d in "fb":
            self.p |= {f"W{d}": rng.normal(0, 0.2, (2 * h, 4 * h)), f"c{d}": np.repeat([0.0, 1.0, 0.0, 0.0], h)}

    def _inputs(self, pages: list[list[list[int]]]) -> tuple[np.ndarray, np.ndarray]:
        longest = max(map(len, pages))
        kind = self.p["E"].dtype
        x, there = np.zeros((longest, len(pages), HIDDEN), kind), np.zeros((longest, len(pages), 1), kind)
        for j, page in enumerate(pages):
            flat, sizes = np.concatenate([np.asarray(b) for b in page]), list(map(len, page))
            x[: len(page), j] = np.add.reduceat(self.p["E"][flat] * _weights(flat, sizes), np.cumsum([0, *sizes[:-1]]))
            there[: len(page), j] = 1
        return x, there

    def _pass(self, x: np.ndarray, there: np.ndarray, way: str, keep: bool = True) -> tuple[np.ndarray, list]:
        """Hidden states in one direction; padding keeps the state at zero, so both ends start afresh."""
        steps = range(len(x)) if way == "f" else range(len(x) - 1, -1, -1)
        h = c = np.zeros((x.shape[1], HIDDEN), x.dtype)
        out, kept = np.zeros_like(x), [None] * len(x)
        for t in steps:
            z = np.concatenate((x[t], h), axis=1)
            i, f, o, g = np.split(z @ self.p[f"W{way}"] + self.p[f"c{way}"], 4, axis=1)
            i, f, o, g = _sigmoid(i), _sigmoid(f), _sigmoid(o), np.tanh(g)
            before, c = c, (f * c + i * g) * there[t]
            h = o * np.tanh(c) * there[t]
            out[t] = h
            if keep:
                kept[t] = (z, i, f, o, g, before, c)
        return out, kept

    def chances(self, pages: list[list[list[int]]]) -> np.ndarray:
        """Chance of each block (row) of each page (column) to belong to the article."""
        x, there = self._inputs(pages)
        both = np.concatenate([self._pass(x, there, d, keep=False)[0] for d in "fb"], axis=2)
        return _sigmoid(both @ self.p["out"] + self.p["b"])

    def gradients(self, pages: list[list[list[int]]], truth: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean logistic loss, back through both directions."""
        x, there = self._inputs(pages)
        runs = {d: self._pass(x, there, d) for d in "fb"}
        both = np.concatenate([runs[d][0] for d in "fb"], axis=2)
        error = (_sigmoid(both @ self.p["out"] + self.p["b"]) - truth) * there[..., 0] / there.sum()
        grads = {k: np.zeros_like(v) for k, v in self.p.items()}
        grads["out"], grads["b"][0] = np.tensordot(error, both, 2), error.sum()
        into = np.zeros_like(x)
        for d, part in zip("fb", (slice(0, HIDDEN), slice(HIDDEN, None))):
            dh = dc = np.zeros((x.shape[1], HIDDEN))
            for t in range(len(x) - 1, -1, -1) if d == "f" else range(len(x)):
                z, i, f, o, g, before, c = runs[d][1][t]
                dh = (dh + error[t][:, None] * self.p["out"][part]) * there[t]
                wave = np.tanh(c)
                dc = (dc + dh * o * (1 - wave**2)) * there[t]
                gates = np.concatenate((dc * g * i * (1 - i), dc * before * f * (1 - f), dh * wave * o * (1 - o),
                                        dc * i * (1 - g**2)), axis=1)
                grads[f"W{d}"] += z.T @ gates
                grads[f"c{d}"] += gates.sum(axis=0)
                dz = gates @ self.p[f"W{d}"].T
                into[t] += dz[:, :HIDDEN]
                dh, dc = dz[:, HIDDEN:], dc * f
        for j, page in enumerate(pages):
            flat, sizes = np.concatenate(page), list(map(len, page))
            np.add.at(grads["E"], flat, np.repeat(into[: len(page), j], sizes, axis=0) * _weights(flat, sizes))
        return grads

    def train(self, pages: list[list[list[int]]], truth: list[list[bool]], passes: int = PASSES, batch: int = 32) -> None:
        """Adam steps over batches of pages of like length."""
        rng, mean = np.random.default_rng(1), {k: np.zeros_like(v) for k, v in self.p.items()}
        square, step = {k: np.zeros_like(v) for k, v in self.p.items()}, 0
        order = sorted(range(len(pages)), key=lambda i: len(pages[i]))
        groups = [order[i: i + batch] for i in range(0, len(order), batch)]
        for _ in range(passes):
            for k in rng.permutation(len(groups)):
                chosen, step = [pages[i] for i in groups[k]], step + 1
                want = np.zeros((max(map(len, chosen)), len(chosen)))
                for j, i in enumerate(groups[k]):
                    want[: len(pages[i]), j] = truth[i]
                rate = 0.01 * (1 - step / (passes * len(groups) + 1))
                for name, g in self.gradients(chosen, want).items():
                    mean[name] = 0.9 * mean[name] + 0.1 * g
                    square[name] = 0.999 * square[name] + 0.001 * g * g
                    self.p[name] -= rate * (mean[name] / (1 - 0.9**step)) / (np.sqrt(square[name] / (1 - 0.999**step)) + 1e-8)
        self.p = {k: v.astype(np.float32) for k, v in self.p.items()}


# How sites mark their parts: tag and names of the wrapper, by what the part is.
PARTS = {
    "article": ["article", "main", "div content", "div post body", "div entry content", "div article text", "section story",
                "div main content", "div main", "section content", "div story body", "div page content", "article post", "div"],
    "menu": ["nav", "div menu", "ul nav", "div navbar", "header", "div header", "div breadcrumb", "div topbar", "ul menu",
             "div navigation", "header site header", "div masthead", "nav main menu"],
    "side": ["aside", "div sidebar", "div widget", "div related", "div ad", "div ads banner", "div advert", "div sponsored",
             "div promo", "div recommended", "div share social", "div newsletter", "div popular", "section related posts"],
    "notice": ["div cookie notice", "div cookie banner", "div consent", "div alert", "div gdpr", "div notice", "div popup modal",
               "div subscribe"],
    "comments": ["div comments", "section comments", "ol comment list", "div comment", "div discussion", "div disqus thread",
                 "div replies", "div reader comments", "article comment"],
    "form": ["form", "form search", "form login", "div signup form", "form newsletter", "fieldset"],
    "footer": ["footer", "div footer", "div copyright", "div bottom", "div site footer", "div legal"],
}
LEAVES = {"article": "p p p p h2 li blockquote td pre", "menu": "li li a", "side": "p div li h3", "notice": "p div button",
          "comments": "p div li h3", "form": "label div p", "footer": "p div li"}

# Elements around a whole page. Their names often speak of parts that the page has somewhere.
WRAPPERS = ["div wrapper", "div container page", "div id root", "form", "form aspnet form", "div site", "div layout"]
WRAPPER_WORDS = ("nav menu header footer sidebar form comments ad widget notice fixed has with no page site sticky main content "
                 "navbar aside banner search login social").split()


def invented_pages(article: list[list[str]], other: list[str], count: int, seed: int = 0) -> Iterator[tuple[list, list[bool]]]:
    """Block sequences with known labels: real texts in wrappers that sites use, in the order of real pages."""
    rng = np.random.default_rng(seed)

    def pick(choices):
        return choices[int(rng.integers(len(choices)))]

    for _ in range(count):
        texts, page, truth = pick(article), [], []
        around = [["body"], *(pick(WRAPPERS).split() for _ in range(int(rng.integers(0, 3))))]
        for element in around:
            if rng.random() < 0.3:
                element += [pick(WRAPPER_WORDS) for _ in range(int(rng.integers(1, 5)))]
        outer = (("html",), *map(tuple, around))
        kinds = [k for k in ("menu", "notice", "side") if rng.random() < 0.6] + ["article"]
        kinds += [k for k in ("side", "comments", "form", "notice", "footer") if rng.random() < 0.5]
        for kind in kinds:
            wrapper = (tuple(pick(PARTS[kind]).split()),)
            if kind != "article" and rng.random() < 0.15:
                wrapper = (tuple(pick(PARTS["article"]).split()), *wrapper)
            # Notices, menus and footers may stand outside of the page's wrappers.
            above = outer[:2] if kind in ("notice", "menu", "footer") and rng.random() < 0.2 else outer
            if kind == "article":
                some = [(t, "h1" if not i and len(texts) > 1 else pick(LEAVES[kind].split())) for i, t in enumerate(texts[:40])]
            else:
                # Comments and adverts read like articles, so their texts come from both kinds.
                pool = pick(article) if kind in ("comments", "side", "notice") and rng.random() < 0.6 else other
                leaf = pick(LEAVES[kind].split())
                some = [(pick(pool), leaf) for _ in range(int(rng.integers(1, 7)))]
            for text, leaf in some:
                page.append((text, (*above, *wrapper, (leaf,))))
                truth.append(kind == "article")
                if kind == "article" and rng.random() < 0.08:
                    # Sites put adverts, links and notices between paragraphs.
                    inner = pick(("side", "side", "notice", "form", "comments"))
                    page.append((pick(pick(article) if rng.random() < 0.5 else other),
                                 (*above, *wrapper, tuple(pick(PARTS[inner]).split()), *pick(((), ((pick(LEAVES[inner].split()),),))))))
                    truth.append(False)
        yield page, truth


def marked_parts(page: str | None) -> tuple[list[str], list[str]]:
    """The texts that a page's markup calls its article, and those that it calls something else."""
    found, around, article, other = blocks(page), set(), [], []
    for _, path, numbers in found:
        first = next((i for i, element in enumerate(path) if ARTICLE & set(element)), 0)
        around.update(numbers[:first])
    for text, path, numbers in found:
        # Around an article, class words and forms speak of the page, not of a part.
        words = {w for n, e in zip(numbers, path) for w in ({e[0]} - {"form"} if n in around else e)}
        if BOILERPLATE & words:
            other.append(text)
        elif ARTICLE & {w for element in path for w in element}:
            article.append(text)
    return article, other


def _stand_in(page: str | None) -> tuple[list[str], list[str]]:
    """Long blocks in place of an article, and the others, for pages that mark nothing."""
    texts = [t for t, *_ in blocks(page)]
    long = [t for t in texts if len(t) >= LONG_BLOCK] or ([max(texts, key=len)] if texts else [])
    return long, [t for t in texts if len(t) < LONG_BLOCK]


def _named_parts(page: str | None) -> tuple[list[str], list[str]]:
    return marked_parts(page) if NAMED.search(page or "") else ([], [])


def _sample(pages: DataFrame, page_id: str, html_col: str, parts_of, sample_pages: int) -> list[tuple[list[str], list[str]]]:
    """Texts of up to ``sample_pages`` pages for which ``parts_of`` finds an article, the first by a hash of id and page.

    Pages of any length are drawn; a page gives a bounded number of texts. Rare pages are looked for in ever larger draws.
    """

    @F.pandas_udf("article array<string>, other array<string>")
    def parts(some: pd.Series) -> pd.DataFrame:
        found = [parts_of(p) for p in some]
        return pd.DataFrame({name: [[t[:BLOCK_CHARS] for t in f[i][:PAGE_BLOCKS]] for f in found]
                             for i, name in enumerate(("article", "other"))})

    order, share = F.pmod(F.xxhash64(page_id, html_col), F.lit(1 << 30)), 2 * sample_pages / max(pages.count(), 1)
    while True:
        drawn = pages.where(order < int(min(share, 1) * (1 << 30))).select(order.alias("_order"), parts(html_col).alias("_parts"))
        found = drawn.where(F.size("_parts.article") > 0).orderBy("_order").limit(sample_pages).collect()
        if share >= 1 or len(found) >= sample_pages // 2:
            return [tuple(r["_parts"]) for r in found]
        share *= 30


def learn(pages: DataFrame, page_id: str = "page_id", html_col: str = "html", sample_pages: int = SAMPLE_PAGES) -> Labeller | None:
    """Train on the texts of up to ``sample_pages`` pages that mark their article.

    If no page does, long blocks of any pages stand in for articles. None if the pages have no text at all.
    """
    parts = (_sample(pages, page_id, html_col, _named_parts, sample_pages)
             or _sample(pages, page_id, html_col, _stand_in, sample_pages))
    if not parts:
        return None
    article, other = [a for a, _ in parts], [t for _, rest in parts for t in rest]
    reader, model = BlockReader(), Labeller()
    made = list(invented_pages(article, other or ["menu"], TRAINING_PAGES))
    model.train([reader(_numbered(page)) for page, _ in made], [t for _, t in made])
    return model


def _numbered(page: list[tuple[str, Path]]) -> list[Block]:
    """Blocks of an invented page; equal elements at the same place are one."""
    numbers: dict[Path, int] = {}
    return [(text, path, tuple(numbers.setdefault(path[:i], len(numbers)) for i in range(1, len(path) + 1))) for text, path in page]


def without_asides(found: list[Block]) -> list[str]:
    """The texts that are not in a menu, form or footer by tag. One that holds over half of the text is around the article."""
    inside = Counter()
    for text, path, numbers in found:
        for element, n in zip(path, numbers):
            if element[0] in ASIDE_TAGS:
                inside[n] += len(text)
    half = sum(len(text) for text, _, _ in found) / 2
    small = {n for n, size in inside.items() if size <= half}
    return [text for text, _, numbers in found if small.isdisjoint(numbers)]


def main_text(page: str | None, model: Labeller | None, reader: BlockReader) -> str:
    return next(iter(main_texts([page], model, reader)))


def main_texts(pages: list[str | None], model: Labeller | None, reader: BlockReader) -> list[str]:
    """The article's blocks of each page, joined by an empty line."""
    found, out = [blocks(p) for p in pages], [""] * len(pages)
    # Pages of like length share a batch.
    order = sorted((j for j, f in enumerate(found) if f), key=lambda j: len(found[j])) if model else []
    while order:
        size = max(1, min(BATCH, len(order), BATCH_BLOCKS // len(found[order[-1]])))
        group, order = order[-size:], order[:-size]
        chance = model.chances([reader(found[j]) for j in group])
        for k, j in enumerate(group):
            out[j] = "\n\n".join(without_asides([b for n, b in enumerate(found[j]) if chance[n, k] >= 0.5]))
    return out


def extract(pages: DataFrame, model: Labeller | None, html_col: str = "html", keep=("page_id", "url")) -> DataFrame:
    """The columns of ``keep``, ``text`` and ``n_chars``, its code points, for every row.

    A null or empty page, and one without an article, has an empty text. Very long pages are read whole.
    Repeated rows get equal texts. An empty table gives an empty result.
    """

    @F.pandas_udf("string")
    def article(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        reader = BlockReader()
        for some in batches:
            yield pd.Series([t for i in range(0, len(some), 2 * BATCH) for t in main_texts(list(some[i: i + 2 * BATCH]), model, reader)],
                            dtype=object)

    return pages.select(*keep, article(F.col(html_col)).alias("text")).withColumn("n_chars", F.length("text").cast("long"))
