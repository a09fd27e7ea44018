from __future__ import annotations

import itertools
import random
import re
import time

import numpy as np
import pytest

from tests.llm.rows import ODD_TEXTS, documents
from windward.llm.personal_data import KINDS, all_spans, finder, passes_luhn, regular_spans, tagged_spans, train
from windward.llm.tagger import Tagger


def digits(text):
    return re.sub("[^0-9]", "", text)


#: The regular forms, written plainly.
BY_HAND = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and passes_luhn(digits(m))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15),
}


def by_hand(text):
    found = [
        (m.start(), KINDS.index(kind), m.end())
        for kind, (pattern, holds) in BY_HAND.items()
        for m in re.finditer(pattern, text)
        if holds(m[0])
    ]
    return sorted(found)


@pytest.mark.parametrize("seed", range(4))
def test_regular_forms_are_what_the_plain_patterns_find(seed):
    # Made-up fragments, strung together at random so that near misses abound.
    parts = ["a", "b.c", "@", "@x.y", ".", "-", " ", "1", "25", "255", "0255", "256", "10.0.0.7", "4111111111111111", "4111-1111 1111-1111",
             "+1", "+", "(017)", "555-7713", "555", "é", "\n", "_", "%", "٣", "00"]
    draw = random.Random(seed)
    for _ in range(3000):
        text = "".join(draw.choice(parts) for _ in range(draw.randrange(16)))
        assert regular_spans(text) == by_hand(text), text


def test_gradient():
    draw = np.random.default_rng(0)
    tagger = Tagger(4, 3, hidden=3)
    x, y = draw.integers(0, 4, (5, 6)), draw.integers(0, 3, (5, 6))
    _, grad = tagger.loss(x, y)
    for name, values in tagger.params.items():
        for _ in range(6):
            at = tuple(draw.integers(0, n) for n in values.shape)
            old, loss = values[at], []
            for step in (1e-5, -1e-5):
                values[at] = old + step
                loss.append(tagger.loss(x, y)[0])
            values[at] = old
            assert abs((loss[0] - loss[1]) / 2e-5 - grad[name][at]) < 1e-6, name


@pytest.fixture(scope="module")
def tagger():
    return train(["the quick brown fox jumps over the lazy dog, and runs on. " * 9, "Größe, Maß und Ziel sind hier genannt. " * 9])


def test_adds_irregular_forms_and_leaves_other_numbers_alone(tagger):
    # Made-up contact data.
    filler, right, false = "and the dog runs over the quick fox ", 0, 0
    draw = random.Random(5)
    for i in range(200):
        span, kind = [
            ("({0}) {1}-{2}", "likely_phone"), ("{0}-{1}-{2}", "likely_phone"), ("jo.do{0} @ mail.org", "likely_email"), ("97[.]51[.]17[.]173", "likely_ip"),
        ][i % 4]
        span = span.format(draw.randrange(100, 999), draw.randrange(100, 999), draw.randrange(1000, 9999))
        before = filler * draw.randrange(1, 5) + "x" * draw.randrange(40) + " "
        right += (len(before), kind, len(before) + len(span)) in all_spans(tagger, [before + span + " " + filler])[0]
        other = draw.choice(["in 2024 there", "version 2.0 of", "on 2026-03-14 at", "12,50 or 7", "no. 123456 is"])
        false += bool(all_spans(tagger, [before + other + " " + filler])[0])
    assert right >= 180 and false <= 4


def test_spans_across_windows_are_joined(tagger):
    for shift in range(0, 100, 7):
        text = "x" * shift + " call (017) 555-7713 now"
        assert (shift + 6, 3, shift + 20) in tagged_spans(tagger, ["", text])[1]


@pytest.mark.parametrize("length", [10, 40, 60, 300])
def test_long_addresses_are_found_whole_at_every_offset(tagger, length):
    # Made-up addresses.
    draw = random.Random(length)
    name, host = ("".join(draw.choice("abcdefghilmnoprstu") for _ in range(n)) for n in (length, length // 2))
    span = f"{name} @ {host}.org"
    found = [(s + 1, "likely_email", s + 1 + len(span)) in all_spans(tagger, ["x" * s + " " + span + " and on"])[0] for s in range(0, 96, 3)]
    assert all(found), found


def test_long_texts_full_of_data_take_linear_time(tagger):
    for text in ("10.0.0.7 and 10.1.2.3, " * 45_000, "x" * 500_000 + " @ " + "y" * 500_000, "jo@x.org jo [@] x.org " * 45_000):
        began = time.process_time()
        all_spans(tagger, [text])
        assert time.process_time() - began < 60


def test_decoding_finds_the_best_of_all_tag_sequences():
    draw = np.random.default_rng(1)
    tagger = Tagger(4, 3, hidden=3)
    tagger.params = {k: draw.normal(size=v.shape) for k, v in tagger.params.items()}
    x = draw.integers(0, 4, (20, 5))
    scores, p = tagger.emissions(x), tagger.params
    for row, best in enumerate(tagger.decode(x)):
        def score(tags):
            return p["first"][tags[0]] + sum(scores[row, t, k] for t, k in enumerate(tags)) + sum(p["move"][a, b] for a, b in zip(tags, tags[1:]))

        assert tuple(best) == max(itertools.product(range(3), repeat=5), key=score)


def test_odd_texts(spark, tagger):
    docs = documents(spark, ODD_TEXTS)
    rows = docs.select("text", finder(tagger)("text").alias("spans")).collect()
    for r in rows:
        assert [(s.start, KINDS.index(s.kind), s.end) for s in r.spans if s.kind in KINDS] == by_hand(r.text or "" if len(r.text or "") < 50_000 else "")
    none = documents(spark, [])
    assert none.select(finder(tagger)("text")).count() == 0
