"""Personal data: patterns for the regular forms, a learned tagger for the others.

E-mail addresses, IP addresses, card and phone numbers in their regular form are
found by patterns.  A character-level bidirectional LSTM with a CRF, trained on
labelled spans, adds what is written irregularly (``likely_...``): phone numbers
without a country code, spaced or bracketed addresses.  It reads overlapping
windows; each character takes its tag from the window in which it lies most
centrally, and spans are read off the joined tags of the whole text.

Every span of these kinds has a digit or an ``@``, so only windows around such
characters are read.  An address that the tagger marks at its ``@`` is taken whole,
however far its name and host reach beyond the window.
"""

from __future__ import annotations

import random
import re
from bisect import bisect_left, bisect_right
from collections.abc import Callable
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from windward.llm.common import SPANS, column, sampled
from windward.llm.tagger import Tagger

KINDS = ["email", "ip", "card", "phone"]
#: Texts that lend the context for training spans, and how much of each is used.
SAMPLE_ROWS, SAMPLE_CHARS = 500, 2_000
#: Length of a window; the next one begins half a window later.
WINDOW = 96
#: Windows tagged at once.
BATCH = 1_024

_HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]*")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TRIGGER = re.compile("[0-9@]")
#: An address in any spelling, the space and brackets around its ``@`` included.
_ADDRESS = re.compile(r"(?<![\w.%+-])[\w.%+-]++ ?[\[(]?@[\])]? ?[\w-]++(?:\.[\w-]++)+")


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def passes_luhn(digits: str) -> bool:
    doubled = [2 * int(d) - 9 * (d > "4") for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10 == 0


def _emails(text: str):
    """Addresses, found from each ``@`` outward so that long words cost no more than short ones."""
    taken, at = 0, text.find("@")
    while at >= 0:
        # The local part is the run of its characters up to the ``@``, read backwards.
        start = at - len(_LOCAL.match(text[taken:at][::-1])[0]) if at > taken else at
        host = _HOST.match(text, at + 1) if start < at else None
        if host:
            taken = host.end()
            yield start, taken
        else:
            taken = max(taken, at + 1)
        at = text.find("@", taken)


def regular_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of every regular form, leftmost and without overlap for each kind."""
    found = [(a, 0, b) for a, b in _emails(text)] if "@" in text else []
    if _TRIGGER.search(text):
        found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(int(p[-4:]) <= 255 and len(p.lstrip("0")) <= 3 for p in m[0].split("."))]
        for m in _CARD.finditer(text):
            if 14 <= len(digits := _digits(m[0])) <= 19 and passes_luhn(digits):
                found.append((m.start(), 2, m.end()))
        found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return sorted(found)


def _likely(kind: int, text: str) -> bool:
    """Whether what the tagger marked can be of its kind at all."""
    digits = _digits(text)
    if kind == 0:
        return bool(_ADDRESS.fullmatch(text))
    if kind == 1:
        parts = re.split("[^0-9]+", text.strip("[]() "))
        return len(parts) == 4 and all(0 < len(p) <= 3 and int(p) <= 255 for p in parts)
    if kind == 2:
        return 14 <= len(digits) <= 19 and passes_luhn(digits)
    return 10 <= len(digits) <= 15 and bool(re.fullmatch(r"\(?[0-9]{2,4}\)?[ .-][0-9 .-]+[0-9]", text))


_SIGNS = "@.-_+() \n[]%,:/="


def _classes(text: str) -> np.ndarray:
    """Character classes: 0 padding, digits, small and capital letters, each sign, others."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    table = np.full(128, 4, np.uint8)
    table[48:58], table[97:123], table[65:91] = 1, 2, 3
    for i, sign in enumerate(_SIGNS):
        table[ord(sign)] = 5 + i
    return np.where(codes < 128, table[np.minimum(codes, 127)], 2)


def _example(draw: random.Random) -> tuple[int | None, str]:
    """A made-up span of some kind in some spelling, or a number that is none (kind None)."""

    def digits(n: int) -> str:
        return "".join(draw.choice("0123456789") for _ in range(n))

    def word() -> str:
        return "".join(draw.choice("abcdefghilmnoprstu") for _ in range(draw.randrange(2, draw.choice([10, 10, 10, 10, 10, 100]))))

    kind = draw.choice([0, 1, 2, 3, 3, None, None])
    if kind == 0:
        at = draw.choice(["@", "@", " @ ", "[@]", "(@)"])
        return kind, word() + draw.choice(["", "." + word(), digits(2)]) + at + word() + draw.choice(["", "." + word()]) + draw.choice([".com", ".org", ".net"])
    if kind == 1:
        return kind, draw.choice([".", ".", "[.]", " . "]).join(str(draw.randrange(256)) for _ in range(4))
    if kind == 2:
        return kind, draw.choice(["", " ", "-", ".", "  "]).join(digits(4) for _ in range(4))
    if kind == 3:
        lead = draw.choice(["+1 ", "+44 ", "", ""])
        return kind, lead + draw.choice(["({}) {}-{}", "{}-{}-{}", "{}.{}.{}", "{} {} {}"]).format(digits(3), digits(3), digits(4))
    return None, draw.choice([digits(draw.randrange(1, 13)), f"{digits(1)}.{digits(1)}", f"20{digits(2)}-{digits(2)}-{digits(2)}", f"{digits(2)},{digits(2)}", f"{word()}{digits(3)}", "%08x" % draw.getrandbits(64), f"@{word()}"])


def train(texts: list[str], examples: int = 4_000, seed: int = 11) -> Tagger:
    """Train on labelled spans set into pieces of ``texts``.

    Tags are 0 outside, ``1 + 2 * kind`` where a span begins, one more inside it.
    """
    draw = random.Random(seed)
    texts = [t for t in texts if t] or ["a text without any numbers in it. "]
    x, y = np.zeros((examples, WINDOW), np.uint8), np.zeros((examples, WINDOW), np.int8)
    for row in range(examples):
        line, tags = "", []
        while len(line) < WINDOW:
            text = draw.choice(texts)
            at = draw.randrange(len(text))
            line += _TRIGGER.sub("x", text[at : at + draw.randrange(1, 40)]) + draw.choice([" ", " ", " ", ": ", "\n", "("])
            tags += [0] * (len(line) - len(tags))
            kind, span = _example(draw)
            line += span + draw.choice([" ", " ", ". ", ", ", "\n", ")"])
            if kind is not None:
                tags += [1 + 2 * kind] + [2 + 2 * kind] * (len(span) - 1)
            tags += [0] * (len(line) - len(tags))
        shift = draw.randrange(len(line) - WINDOW + 1)
        x[row], y[row] = _classes(line[shift : shift + WINDOW]), tags[shift : shift + WINDOW]
        if draw.random() < 0.2:  # as where a text begins or ends: padding up to a place between spans
            between = [i for i in range(WINDOW) if y[row, i] == 0 or y[row, i] % 2]
            if between:
                at = draw.choice(between)
                outside = slice(0, at) if at < WINDOW // 2 else slice(at, WINDOW)
                x[row, outside], y[row, outside] = 0, 0
    tagger = Tagger(5 + len(_SIGNS), 1 + 2 * len(KINDS))
    tagger.fit(x, y)
    return tagger


def _windows(text: str) -> list[int]:
    """Numbers of the windows that own the characters around each digit or ``@``."""
    half, quarter = WINDOW // 2, WINDOW // 4
    at = np.array([m.start() for m in _TRIGGER.finditer(text)], np.int64)
    return np.unique((at[:, None] + [-half + quarter, 0, half - quarter] - quarter) // half).tolist() if len(at) else []


def tagged_spans(tagger: Tagger, texts: list[str]) -> list[list[tuple[int, int, int]]]:
    """(start, kind, end) of what the tagger marks in each text, windows joined."""
    half, quarter = WINDOW // 2, WINDOW // 4
    own = [(i, k) for i, text in enumerate(texts) for k in _windows(text)]
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    padded, padded_of, open_span = np.empty(0, np.uint8), -1, None

    def close() -> None:
        nonlocal open_span
        if open_span:
            i, start, kind, end = open_span
            found[i].append((start, kind, end))
        open_span = None

    for at in range(0, len(own), BATCH):
        part = own[at : at + BATCH]
        x = np.zeros((len(part), WINDOW), np.uint8)
        for row, (i, k) in enumerate(part):
            if padded_of != i:
                padded, padded_of = np.concatenate([np.zeros(half, np.uint8), _classes(texts[i]), np.zeros(WINDOW, np.uint8)]), i
            piece = padded[half * (k + 1) : half * (k + 1) + WINDOW]
            x[row, : len(piece)] = piece
        tags = tagger.decode(x)[:, quarter : quarter + half]  # each window's own characters
        for row in np.flatnonzero(tags.any(axis=1)):
            i, k = part[row]
            for j in np.flatnonzero(tags[row]).tolist():
                place, tag = half * k + quarter + j, int(tags[row, j])
                kind = (tag - 1) // 2
                if not (open_span and open_span[0] == i and open_span[3] == place and open_span[2] == kind and tag % 2 == 0):
                    close()
                    open_span = (i, place, kind, place)
                open_span = (*open_span[:3], place + 1)
    close()
    return found


def _whole(text: str, tagged: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """The tagger's spans without outer spaces and stops, and each address as far as it reaches."""
    addresses = [m.span() for m in _ADDRESS.finditer(text)] if "@" in text else []
    starts, found = [a for a, _ in addresses], set()
    for a, kind, b in tagged:
        a = max(a, 0)
        span = text[a : min(b, len(text))]
        a, b = a + len(span) - len(span.lstrip(" \n.,:")), a + len(span.rstrip(" \n.,:"))
        if kind == 0 and "@" in span:
            at = bisect_right(starts, text.index("@", a)) - 1
            if at >= 0 and addresses[at][1] > a:
                a, b = addresses[at]
        if a < b and _likely(kind, text[a:b]):
            found.add((a, kind, b))
    return sorted(found)


def all_spans(tagger: Tagger, texts: list[str]) -> list[list[tuple[int, str, int]]]:
    """Regular spans, and the tagger's where they overlap none of these, by start and kind."""
    result, names = [], KINDS + [f"likely_{k}" for k in KINDS]
    for text, tagged in zip(texts, tagged_spans(tagger, texts)):
        spans = regular_spans(text)
        starts, furthest = [a for a, _, _ in spans], list(accumulate((b for _, _, b in spans), max))
        for a, kind, b in _whole(text, tagged):
            before = bisect_left(starts, b)  # regular spans that begin before this one ends
            if not before or furthest[before - 1] <= a:
                spans.append((a, kind + len(KINDS), b))
        result.append([(a, names[kind], b) for a, kind, b in sorted(spans)])
    return result


def fit(docs: DataFrame, text: str = "text") -> Tagger:
    """Train with context from a sample of about ``SAMPLE_ROWS`` documents."""
    sample = sampled(docs.select(column(docs, text).alias("text")), SAMPLE_ROWS)
    return train([r[0] for r in sample.select(F.substring("text", 1, SAMPLE_CHARS)).collect()])


def finder(tagger: Tagger) -> Callable[[Column], Column]:
    """Column function from text to its spans, in code points; NULL and empty texts have none."""

    @F.arrow_udf(SPANS)
    def find(texts: pa.Array) -> pa.Array:
        rows = []
        for at in range(0, len(texts), 256):
            plain = [t or "" for t in texts[at : at + 256].to_pylist()]
            rows += [[{"start": a, "kind": k, "end": b} for a, k, b in spans] for spans in all_spans(tagger, plain)]
        return pa.array(rows, to_arrow_type(SPANS))

    return find
