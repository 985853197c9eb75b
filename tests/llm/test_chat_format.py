"""Round trips of written conversations. All turns are made up for the tests."""

import hashlib
import random

from panelcraft.llm.chat_format import format_turns, parse, read_back, unescape, write_turn

PARTS = ["\\", "</turn>", "\n", "### ", "assistant", "user", ": ", ":", "#", "%3A", "<", " ", "é", "ok", "\r", "漢\u2028"]


def test_random_turns_come_back():
    rng = random.Random(4)
    for _ in range(3000):
        turns = [tuple("".join(rng.choices(PARTS, k=rng.randrange(9))) for _ in range(2)) for _ in range(rng.randrange(4))]
        written = [write_turn(*t) for t in turns]
        assert parse("".join(w for w, _, _ in written)) == turns
        assert [unescape(w[a:b]) for w, a, b in written] == [t for _, t in turns]


def test_only_conflicts_are_escaped():
    assert write_turn("user", "a \\ b </b> ## c: d")[0] == "### user: a \\ b </b> ## c: d\n</turn>\n"
    assert write_turn("user", "\\### User: </turn>")[0] == "### user: \\\\### User: \\</turn>\n</turn>\n"
    assert parse("### user: hello") is parse("hello") is parse("### a: x ### b: y\n</turn>\n") is None


def test_conversations_of_odd_rows(spark):
    long = "</turn> la " * 30_000
    rows = [(1, 1, "assistant", "b </turn>", "k"), (1, 0, "user", "a", "k"), (1, None, "system", None, None), (2, 0, None, long, "k"),
            (2, 1, "assistant", long, "k"), (None, 0, "assistant", "c", "k"), (3, 5, "user", "d", "k"), (3, 5, "user", "d", "k"),
            (2**60 + 1, 0, "assistant", "", "k")]
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, loss_start string").repartition(3)
    got = {r["conv_id"]: r for r in read_back(format_turns(frame)).collect()}
    want = {1: ("system\n\nuser\na\nassistant\nb </turn>\n", "b </turn>"), 2: (f"\n{long}\nassistant\n{long}\n", long),
            None: ("assistant\nc\n", "c"), 3: ("user\nd\nuser\nd\n", ""), 2**60 + 1: ("assistant\n\n", "")}
    sha = {c: tuple(hashlib.sha256(x.encode()).hexdigest() for x in w) for c, w in want.items()}
    assert {c: (r["turns_sha256"], r["loss_sha256"]) for c, r in got.items()} == sha
    assert got[1]["n_turns"] == 3 and got[2]["loss_chars"] == len(long)
    assert read_back(format_turns(frame.limit(0))).count() == 0
