"""Packing token ids into training sequences of one length by best-fit decreasing.

A document longer than a sequence is first cut into full windows and a rest. The pieces of a block
of documents are then placed from long to short, each into the open sequence with the least room
that still holds it; a segment tree over the remaining room finds that sequence. Blocks are
consecutive documents of one task, a few thousand sequences each, so packing moves no data between
tasks, needs bounded memory, and leaves padding only where a block's last pieces do not add up.
"""

from __future__ import annotations

import json
import unicodedata
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

END = 1
BLOCK_TOKENS = 4_000_000
CACHED_WORDS = 1_000_000
# The split pattern of the word-level tokenizers that the word cache is for, and the text it is applied to here.
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
LATIN = regex.compile("[\x20-\x7E\xA1-\u012F\u0132-\u017F]*")
PIECES = ("doc_id {id}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


class Encoder:
    """Token ids of whole texts as little-endian unsigned 32-bit integers.

    The tokenizer never joins characters across white space, so each distinct word is encoded once
    and looked up from then on. Lower-casing A-Z first lets more words share an entry; the
    tokenizer lower-cases anyway, but composes accents before it does, so texts with combining
    accents skip that step. Texts that contain a special token go to the tokenizer as they are.
    """

    def __init__(self, spec: str):
        from tokenizers import Tokenizer

        self.whole = Tokenizer.from_str(spec)
        self.special = [t.content for t in self.whole.get_added_tokens_decoder().values()]
        self.by_word = '"Lowercase"' in spec and json.dumps(PIECE.pattern) in spec
        # Byte-level models spell each byte as a character: printable ones as themselves, the others from U+0100 on.
        plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        self.letters = {b: 0x100 + i for i, b in enumerate(sorted(set(range(0x100)) - set(plain)))}
        self.words: dict[bytes, bytes] = {}
        self.pieces: dict[str, bytes] = {}

    def __call__(self, text: str) -> bytes:
        if not self.by_word or any(s in text.lower() for s in self.special):
            return self._encode(text)
        data = text.encode()
        words = (data if b"\xcc" in data or b"\xcd" in data else data.lower()).split()
        try:
            return b"".join(map(self.words.__getitem__, words))
        except KeyError:
            if len(self.words) > CACHED_WORDS:
                self.words.clear()
                self.pieces.clear()
            self._learn([w for w in set(words) if w not in self.words])
            return b"".join(map(self.words.__getitem__, words))

    def _encode(self, text: str) -> bytes:
        return np.array(self.whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _learn(self, new: list[bytes]) -> None:
        """Split new words into the tokenizer's pieces and encode those not met before.

        Words with characters beyond the Latin alphabets are left to the tokenizer whole.
        """
        joined = unicodedata.normalize("NFC", b" ".join(new).decode()).lower()
        if not LATIN.fullmatch(joined):
            self.words.update((w, self._encode(w.decode())) for w in new)
            return
        pieces = [PIECE.findall(w) for w in joined.split(" ")]
        tokenize = self.whole.model.tokenize
        for piece in {p for w in pieces for p in w if p not in self.pieces}:
            spelled = piece.encode().decode("latin-1").translate(self.letters)
            self.pieces[piece] = array("I", [t.id for t in tokenize(spelled)]).tobytes()
        known = self.pieces.__getitem__
        self.words.update(zip(new, [b"".join(map(known, w)) for w in pieces]))


class OpenSequences:
    """Open sequences by remaining room; finds the tightest that holds a length in logarithmic time."""

    def __init__(self, window: int):
        self.width = 1 << window.bit_length()
        self.filled = [0] * (2 * self.width)
        self.at: list[list[int]] = [[] for _ in range(self.width)]

    def add(self, room: int, sequence: int) -> None:
        self.at[room].append(sequence)
        self._count(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return (sequence, room) with the least room of at least ``length``."""
        i = length + self.width
        while not self.filled[i]:
            while i & 1:
                i >>= 1
            if not i:
                return None
            i += 1
        while i < self.width:
            i = 2 * i if self.filled[2 * i] else 2 * i + 1
        room = i - self.width
        self._count(room, -1)
        return self.at[room].pop(), room

    def _count(self, room: int, by: int) -> None:
        i = room + self.width
        while i:
            self.filled[i] += by
            i >>= 1


def best_fit(lengths: Iterable[int], window: int) -> tuple[list[int], list[int], int]:
    """Sequence and offset of each piece, and the number of sequences. Equal lengths keep their order."""
    lengths = list(lengths)
    sequence, offset, used, open_ = [0] * len(lengths), [0] * len(lengths), 0, OpenSequences(window)
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = open_.take(lengths[i])
        if found is None:
            found = (used, window)
            used += 1
        sequence[i], offset[i] = found[0], window - found[1]
        if found[1] > lengths[i]:
            open_.add(found[1] - lengths[i], found[0])
    return sequence, offset, used


def pack(docs: DataFrame, tokenizer_json: str, window: int = 2048, end_id: int = END, doc_id: str = "doc_id",
         text: str = "text", block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """One row per piece: ``doc_id``, ``start``, ``length``, ``ids``, ``doc_tokens``, ``sequence_id``, ``offset``.

    A document's ids are those of its text and then ``end_id``; a null or empty text has only that
    one. ``ids`` holds the piece's ids as little-endian unsigned 32-bit integers, ``start`` counts the
    document's ids before it, ``offset`` the sequence's. The pieces of a sequence leave no gap.
    Rows that repeat an id are packed one by one. An empty table gives an empty result.
    ``tokenizer_json`` is the tokenizer file's content.
    """
    kind = docs.schema[doc_id].dataType.simpleString()
    end = np.array([end_id], "<u4").tobytes()

    def flush(pieces: list[tuple], first: int) -> tuple[pd.DataFrame, int]:
        sequence, offset, used = best_fit((p[2] for p in pieces), window)
        out = pd.DataFrame(pieces, columns=["doc_id", "start", "length", "ids", "doc_tokens"])
        return out.assign(sequence_id=np.array(sequence, "int64") + first, offset=offset), first + used

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, pieces, held, first = Encoder(tokenizer_json), [], 0, TaskContext.get().partitionId() << 33
        for pdf in batches:
            for key, value in zip(pdf["doc_id"].astype(object), pdf["text"]):
                ids = encode(value or "") + end
                total = len(ids) // 4
                pieces += [(key, a, min(window, total - a), ids[4 * a: 4 * (a + window)], total)
                           for a in range(0, total, window)]
                held += total
                if held >= block_tokens:
                    out, first = flush(pieces, first)
                    pieces, held = [], 0
                    yield out
        if pieces:
            yield flush(pieces, first)[0]

    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInPandas(run, PIECES.format(id=kind))
