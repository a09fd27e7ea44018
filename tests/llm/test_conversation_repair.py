from __future__ import annotations

import hashlib
import itertools
import random
import re

from windward.llm.conversation_repair import edits, parsed, repair_conversations, text_digests, turn_cell

SCHEMA = "conv_id long, turn long, role string, text string"
SOUND = re.compile("(s?(ua)+)?")


def cheapest(codes):
    """Try every edit of every turn, with up to three insertions before each turn and at the end."""
    inserted = ["".join(x) for n in range(4) for x in itertools.product("ua", repeat=n)]
    found = []
    choices = []
    for code in codes:
        more = code.isupper()
        kept = [] if code == "-" else [(more, "K", code.lower()), (2 + more, "R", "u"), (2 + more, "R", "a")]
        choices.append([(3, "D", ""), *kept])
    for chosen in itertools.product(*choices):
        for added in itertools.product(inserted, repeat=len(codes) + 1):
            roles = "".join(a + c[2] for a, c in zip(added, chosen)) + added[-1]
            if SOUND.fullmatch(roles):
                audit = "".join("I" * len(a) + c[1] for a, c in zip(added, chosen)) + "I" * len(added[-1])
                found.append((sum(c[0] for c in chosen) + 2 * len("".join(added)), audit))
    return min(found)


def plan(codes):
    cell = parsed([turn_cell(c) for c in codes])
    return min(cell[0, end] for end in (0, 3) if (0, end) in cell)


def test_repairs_are_the_cheapest():
    for n in range(3):
        for codes in itertools.product("suaxSUAX-", repeat=n):
            assert plan("".join(codes)) == cheapest("".join(codes)), codes


def test_long_conversations_parse_in_groups(monkeypatch):
    draw = random.Random(2)
    many = ["".join(draw.choice("suaxSUAX-") for _ in range(n)) for n in (5, 17, 40)]
    grouped = [plan(c) for c in many]
    monkeypatch.setattr("windward.llm.conversation_repair.RUN", 50)
    assert [plan(c) for c in many] == grouped
    for codes, (_, audit) in zip(many, grouped):
        roles = "".join((r or codes[at])[0] for at, e, r in edits(codes, audit) if e != "D")
        assert SOUND.fullmatch(roles.lower())


def test_turns_and_report(spark):
    # Made up for this test: conversations with every fault.
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi!"),
        (2, 0, "user", "One."), (2, 0, "user", "One."), (2, 3, "assistant", "Two"), (2, 5, "assistant", " \n"),
        (3, None, "assistant", "Late."), (3, 7, None, None),
        (None, 1, "tool", "x."), (None, 2, "assistant", "y."),
    ]
    repaired, report = repair_conversations(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(1,), (4,)], "conv_id long"))
    assert {tuple(r) for r in report.collect()} == {(1, 0, 0, 0, 0, 0, 0, "KKK"), (4, 0, 0, 0, 0, 0, 0, "")}
    repaired, report = repair_conversations(spark.createDataFrame(rows, SCHEMA).selectExpr("*", "0 as piece", "1 as `key`"))
    assert {r.conv_id: tuple(r)[1:] for r in report.collect()} == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (3, 1, 1, 1, 2, 7, "KDKD"),
        3: (0, 1, 0, 0, 1, 5, "IKD"),
        None: (0, 0, 0, 0, 1, 2, "RK"),
    }
    turns = sorted((r for r in repaired.collect() if r.edit != "D"), key=lambda r: (r.conv_id or 0, r.position))
    assert [tuple(r)[2:] for r in turns if r.conv_id in (None, 3)] == [("R", "user", "x."), ("K", "assistant", "y."), ("I", "user", ""), ("K", "assistant", "Late.")]
    digests = {r.conv_id: r.repaired_sha256 for r in text_digests(repaired).collect()}
    assert digests[2] == hashlib.sha256(b"user:One.\nassistant:Two").hexdigest() and len(digests) == 4


def test_a_conversation_over_many_pieces(spark):
    turns = [(9, i, "assistant" if i % 2 else "user", f"turn {i}.") for i in range(2000) if i % 300 != 7]
    turns += [(9, 1500, "user", "turn 4."), (8, None, "user", "no number."), (8, 300, "assistant", "far later.")]
    repaired, report = repair_conversations(spark.createDataFrame(turns, SCHEMA))
    found = {r.conv_id: r for r in report.collect()}
    assert (found[9].gaps, found[9].duplicate, found[9].cost, found[8].audit) == (7, 1, 17, "KK")
    texts = [r.text for r in sorted((r for r in repaired.where("conv_id = 9").collect()), key=lambda r: r.position) if r.text]
    assert [t for t in texts if t != "turn 4."] == [t[3] for t in turns[:-3] if t[3] != "turn 4."]


def test_an_empty_table(spark):
    repaired, report = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert repaired.count() == report.count() == text_digests(repaired).count() == 0
