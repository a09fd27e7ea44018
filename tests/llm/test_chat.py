from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.rows import ODD_TEXTS
from windward.llm.chat import digests, escaped, tokens, unescaped, windows

SCHEMA = "conv_id long, turn long, role string, text string"


def conversations(seed=1, number=25):
    # Made-up chat turns, control strings among them.
    draw = random.Random(seed)
    pieces = ["hello ", "<|end|>", "</s>", "[INST]", "[/INST]", "\\", "<\\", "\\\\<", "é", "\n", "<|assistant|>", "$1"]
    rows = []
    for conv in range(number):
        roles = ["system"] * (conv % 2) + ["user", "assistant"] * draw.randrange(1, 9)
        for turn, role in enumerate(roles):
            rows.append((conv, turn, role, "".join(draw.choice(pieces) for _ in range(draw.randrange(60)))))
    rows += [(99, i, "assistant", t) for i, t in enumerate(ODD_TEXTS)]
    rows += [(98, 1, "user", "same")] * 3 + [(98, None, None, None), (None, 0, "user", "no id")]
    draw.shuffle(rows)
    return rows


def by_hand(rows):
    convs = defaultdict(list)
    for conv, turn, role, text in rows:
        convs[conv].append((-1 if turn is None else turn, role or "", text or ""))
    found = set()
    for conv, turns in convs.items():
        turns.sort()
        whole = "".join(f"{role}\n{text}\n" for _, role, text in turns)
        loss = "".join(text for _, role, text in turns if role == "assistant")
        found.add((conv, len(turns), hashlib.sha256(whole.encode()).hexdigest(), len(loss), hashlib.sha256(loss.encode()).hexdigest()))
    return found


@pytest.mark.parametrize("budget", [40, 200, 4096])
def test_windows_read_back_to_the_same_turns(spark, budget):
    rows = conversations()
    formatted = windows(spark.createDataFrame(rows, SCHEMA), budget, budget // 4)
    result = digests(formatted)
    assert {tuple(r)[:5] for r in result.collect()} == by_hand(rows)
    if budget == 40:
        assert formatted.where("window > 3").count() > 0


@pytest.mark.parametrize("row_chars", [0, 500])
def test_long_conversations_are_hashed_turn_by_turn(spark, row_chars):
    rows = conversations()
    result = digests(windows(spark.createDataFrame(rows, SCHEMA), 200, 50), row_chars)
    assert sorted(map(str, (tuple(r)[:5] for r in result.collect()))) == sorted(map(str, by_hand(rows)))


def test_spans_keep_to_the_budget_and_repeat_context(spark):
    rows = [(1, 0, "system", "be kind")] + [(1, t, ("assistant", "user")[t % 2], f"turn {t} " + "x" * 72) for t in range(1, 40)]
    formatted = windows(spark.createDataFrame(rows, SCHEMA), 150, 50, 2).orderBy("window").collect()
    assert len(formatted) > 10
    own = []
    for w in formatted:
        assert [t.position for t in w.turns] == sorted(t.position for t in w.turns)
        assert w.turns[0].position == 0 and w.text.startswith("<|system|>be kind<|end|>")
        repeated = [t.position for t in w.turns[1:] if t.repeated]
        new = [t.position for t in w.turns if not t.repeated]
        assert not any(t.in_loss for t in w.turns if t.repeated)
        assert len(repeated) == (0 if w.window == 0 else min(2, new[0] - 1)) and (not repeated or repeated[-1] == new[0] - 1)
        assert len(new) == 1 or sum(24 for _ in new) <= 100
        own += new
    assert own == list(range(40))


def test_windows_keep_to_counted_tokens(spark):
    # Made-up turns of digits that take a token for each character; one has no count.
    rows = [(1, t, ("user", "assistant")[t % 2], "7" * 40, 44 if t else None) for t in range(20)]
    turns = spark.createDataFrame(rows, SCHEMA + ", n long")
    own = [[t.position for t in w.turns if not t.repeated] for w in windows(turns, 150, 50, 2, "n").orderBy("window").collect()]
    assert sum(own, []) == list(range(20))
    assert all(sum(rows[p][4] or 14 for p in span) <= 100 for span in own)


def test_escaping_is_reversible_and_hides_control_strings(spark):
    draw = random.Random(3)
    texts = ["".join(draw.choice("\\<[|>a/sINST]$1") for _ in range(12)) for _ in range(500)]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = rows.select("t", escaped(F.col("t")).alias("e"), unescaped(escaped(F.col("t"))).alias("u"), tokens(F.col("t"))).collect()
    assert all(r.t == r.u and "<|" not in r.e and "</" not in r.e and "[I" not in r.e for r in rows)


def test_empty_table(spark):
    assert digests(windows(spark.createDataFrame([], SCHEMA))).count() == 0
