"""Conversations as training text that gives back every turn exactly.

A turn is written as ``### role: text``, a line break, ``</turn>`` and another line break. A text that
holds such marks itself would be read as turns that nobody took. So each written turn is read back by
a parser that knows only the grammar; where it finds another turn than the source's, or none, the
text's marks get a backslash more, and the turn is read again. The parser takes one backslash away
from any mark that has some. A turn ends where its marks end, so written turns that come back one by
one come back from the whole conversation too, and each is written where its row lies.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcraft.llm.common import in_frames, pieces_by_key

END = "\n</turn>\n"
HEADER = re.compile(r"### ([^\n:]*): ")
MARK = re.compile(r"(\\*)(?:(</turn>)|### [^\n:]*: )")
ODD_IN_ROLE = re.compile(r"[%:<\n]")
WRITTEN = "text string, loss_start int, loss_end int"
SUMMARY = ("conv_id string, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def parse(text: str) -> list[tuple[str, str]] | None:
    """The turns (role, text) of a written conversation; None if the grammar does not allow it."""
    turns, at = [], 0
    while at < len(text):
        header = HEADER.match(text, at)
        if not header:
            return None
        parts, start = [], header.end()
        for mark in MARK.finditer(text, start):
            parts.append(text[start: mark.start()])
            start = mark.start() + 1
            if not mark[1]:
                break
        else:
            return None
        said = "".join(parts)
        if not mark[2] or said[-1:] != "\n" or text[mark.end(): mark.end() + 1] != "\n":
            return None
        turns.append((re.sub("%(..)", lambda m: chr(int(m[1], 16)), header[1]), said[:-1]))
        at = mark.end() + 1
    return turns


def unescape(text: str) -> str:
    """A piece of a written turn's text as it was in the source."""
    return MARK.sub(lambda m: m[0][1:] if m[1] else m[0], text)


def write_turn(role: str, text: str) -> tuple[str, int, int]:
    """A turn in the template, and where its text starts and ends there."""
    header = "### " + ODD_IN_ROLE.sub(lambda m: f"%{ord(m[0]):02X}", role) + ": "
    for body in (text, MARK.sub(r"\\\g<0>", text)):
        written = header + body + END
        if parse(written) == [(role, text)]:
            return written, len(header), len(header) + len(body)
    raise ValueError("a turn does not come back from its own text")


def format_turns(turns: DataFrame, learned_role: str = "assistant", conv_id: str = "conv_id", turn: str = "turn",
                 role: str = "role", text: str = "text") -> DataFrame:
    """One row per input row: ``conv_id``, ``turn``, ``text`` and the span of it that a model learns to say.

    A conversation's texts, joined by turn, are its training text. ``loss_start`` and ``loss_end`` count
    characters from the start of the row's text; they are null for roles other than ``learned_role``. A null
    role or text counts as empty. Very long texts stay whole, repeated rows are written one by one, and an
    empty table gives an empty result.
    """

    @F.pandas_udf(WRITTEN)
    def write(roles: pd.Series, texts: pd.Series) -> pd.DataFrame:
        rows = [write_turn(r or "", t or "") for r, t in zip(roles, texts)]
        out = pd.DataFrame(rows, columns=["text", "loss_start", "loss_end"])
        out[["loss_start", "loss_end"]] = out[["loss_start", "loss_end"]].astype("Int32").where(roles == learned_role)
        return out

    return turns.select(F.col(conv_id).alias("conv_id"), F.col(turn).alias("turn"), write(role, text).alias("_w")).select(
        "conv_id", "turn", "_w.*")


def read_back(written: DataFrame) -> DataFrame:
    """One row per conversation: what the parser and the loss spans give back from the texts of ``format_turns``.

    ``turns_sha256`` is the digest of role, line break, text, line break for each turn, ``loss_sha256`` that of the
    learned texts. Turns with equal numbers, null first, are taken by their written text. Rows without a conversation
    id form one conversation. A conversation streams through one task, which never holds it whole.
    """
    kind = written.schema["conv_id"].dataType

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
        last, state = None, None
        for key, texts, starts, ends in pieces_by_key(batches):
            if state and key != last:
                yield _summary(last, *state)
            if not state or key != last:
                last, state = key, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            turns = parse("".join(texts))
            learned = "".join(unescape(t[int(a): int(b)]) for t, a, b in zip(texts, starts, ends) if a == a and a is not None)
            state[0] += len(turns)
            state[1].update("".join(f"{r}\n{t}\n" for r, t in turns).encode())
            state[2] += len(learned)
            state[3].update(learned.encode())
            state[4] += sum(map(len, texts))
        if state:
            yield _summary(last, *state)

    keyed = written.select(F.col("conv_id").cast("string").alias("_key"), "turn", "text", "loss_start", "loss_end")
    dealt = keyed.repartition("_key").sortWithinPartitions("_key", "turn", "text").drop("turn")
    return dealt.mapInPandas(in_frames(run, SUMMARY), SUMMARY).withColumn("conv_id", F.col("conv_id").cast(kind))


def _summary(key, n_turns, turns, loss_chars, loss, chars) -> tuple:
    return key, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars
