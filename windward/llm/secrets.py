"""Secret scanning with one deterministic automaton for all rules.

The rules' regular expressions are compiled into one automaton by subset
construction and minimised into a transition array; a text's bytes then pass
through it once, whatever the number of rules.  Where it reports the end of a
match, two small automata of that rule find the match's outermost start and end.
"""

from __future__ import annotations

from functools import lru_cache
from re import _constants as ops
from re import _parser

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from windward.llm.common import SPANS


def _value(match: bytes) -> bytes:
    """The assigned value: what follows the first ``:`` or ``=``, an opening quote left out."""
    at = min(i for i in (match.find(b":"), match.find(b"=")) if i >= 0)
    value = match[at + 1 :].lstrip(b" ")
    return value[1:] if value[:1] in (b'"', b"'") else value


#: Kind, pattern, and what a match must fulfil.  Patterns are greedy: a match
#: begins as far left and ends as far right as it can.
RULES = [
    (
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+""",
        lambda m: len(_value(m)) >= 12,
    ),
    ("access", "AKIA[A-Z0-9]+", lambda m: len(m) >= 18),
    ("hex", "[0-9a-f]{16,}", lambda m: True),
    ("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY-----", lambda m: True),
    ("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", lambda m: len(m) >= 40),
    ("github", "gh[pousr]_[A-Za-z0-9]+", lambda m: len(m) >= 40),
    ("slack", "xox[abprs]-[A-Za-z0-9-]+", lambda m: len(m) >= 20),
]


class Nfa:
    """Nondeterministic automaton over bytes; ``backwards`` reads each match from its end."""

    def __init__(self, patterns: list[str], backwards: bool = False) -> None:
        self.steps: list[list[tuple[frozenset, int]]] = []
        self.free: list[list[int]] = []
        self.backwards = backwards
        self.start, self.ends = self._state(), {}
        for rule, pattern in enumerate(patterns):
            self.ends[self._sequence(_parser.parse(pattern), self.start, False)] = rule

    def _state(self) -> int:
        self.steps.append([])
        self.free.append([])
        return len(self.steps) - 1

    def _on(self, at: int, chars: set[int], fold: bool) -> int:
        if fold:
            chars = chars | {ord(chr(c).swapcase()) for c in chars if chr(c).isalpha()}
        to = self._state()
        self.steps[at].append((frozenset(chars), to))
        return to

    def _sequence(self, items, at: int, fold: bool) -> int:
        begin = self._state()
        self.free[at].append(begin)
        at = begin
        for op, value in reversed(items) if self.backwards else items:
            at = self._item(op, value, at, fold)
        return at

    def _item(self, op, value, at: int, fold: bool) -> int:
        if op is ops.LITERAL:
            return self._on(at, {value}, fold)
        if op is ops.IN:
            chars = set()
            for kind, given in value:
                if kind is ops.LITERAL:
                    chars.add(given)
                elif kind is ops.RANGE:
                    chars.update(range(given[0], given[1] + 1))
                else:
                    raise ValueError(f"not supported in a rule: {kind}")
            return self._on(at, chars, fold)
        if op is ops.SUBPATTERN:
            _, flags, _, items = value
            return self._sequence(items, at, fold or bool(flags & _parser.SRE_FLAG_IGNORECASE))
        if op is ops.BRANCH:
            end = self._state()
            for items in value[1]:
                self.free[self._sequence(items, at, fold)].append(end)
            return end
        if op is ops.MAX_REPEAT:
            least, most, items = value
            for _ in range(least):
                at = self._sequence(items, at, fold)
            end = self._state()
            self.free[at].append(end)
            if most is ops.MAXREPEAT:
                loop = self._state()
                self.free[at].append(loop)
                self.free[self._sequence(items, loop, fold)] += [loop, end]
            for _ in range(0 if most is ops.MAXREPEAT else most - least):
                at = self._sequence(items, at, fold)
                self.free[at].append(end)
            return end
        raise ValueError(f"not supported in a rule: {op}")

    def closure(self, states) -> frozenset:
        found, todo = set(states), list(states)
        while todo:
            for to in self.free[todo.pop()]:
                if to not in found:
                    found.add(to)
                    todo.append(to)
        return frozenset(found)


class Dfa:
    """Minimal deterministic automaton as a flat array: state plus byte gives the next state.

    States are multiples of 256.  Those from ``accepting`` on end a match of the
    rules in ``rules``.  ``anywhere`` lets a match begin at every byte.
    """

    def __init__(self, patterns: list[str], backwards: bool = False, anywhere: bool = False) -> None:
        nfa = Nfa(patterns, backwards)
        sets = {chars for steps in nfa.steps for chars, _ in steps}
        classes: dict[tuple, list[int]] = {}
        for byte in range(256):
            classes.setdefault(tuple(byte in chars for chars in sets), []).append(byte)
        start = nfa.closure([nfa.start])
        number, todo, table = {start: 0}, [start], []
        while todo:  # subset construction, one byte of each class
            states, row = todo.pop(0), []
            for own in classes.values():
                reached = {to for s in states for chars, to in nfa.steps[s] if own[0] in chars}
                reached = nfa.closure(reached | {nfa.start} if anywhere else reached)
                if reached not in number:
                    number[reached] = len(number)
                    todo.append(reached)
                row.append(number[reached])
            table.append(row)
        ends = [frozenset(nfa.ends[s] for s in states if s in nfa.ends) for states in number]
        dead = number.get(frozenset(), -1)
        self._fill(np.array(table), ends, list(classes.values()), dead)

    def _fill(self, table: np.ndarray, ends: list[frozenset], classes: list[list[int]], dead: int) -> None:
        """Merge states that no input tells apart, and put the accepting ones last."""
        kinds = {e: i for i, e in enumerate(sorted(set(ends), key=lambda e: (len(e), sorted(e))))}
        block = np.array([kinds[e] for e in ends])
        while True:
            _, finer = np.unique(np.column_stack([block, block[table]]), axis=0, return_inverse=True)
            finer = finer.reshape(-1)
            if finer.max() == block.max():
                break
            block = finer  # sorted by the old block first, so accepting states stay last
        count = block.max() + 1
        one = np.array([np.argmax(block == b) for b in range(count)])
        full = np.zeros((count, 256), np.int64)
        for i, own in enumerate(classes):
            full[:, own] = (block[table[one, i]] * 256)[:, None]
        self.step = full.ravel().tolist()
        self.start = int(block[0]) * 256
        self.dead = int(block[dead]) * 256 if dead >= 0 else -1
        self.rules = {int(b) * 256: sorted(ends[s]) for b, s in enumerate(one) if ends[s]}
        self.accepting = min(self.rules)

    def furthest(self, data: bytes) -> int:
        """Length of the longest match at the beginning of ``data``."""
        state, best, step = self.start, 0, self.step
        for i, byte in enumerate(data, 1):
            state = step[state + byte]
            if state >= self.accepting:
                best = i
            elif state == self.dead:
                break
        return best


    def first_end(self, data: bytes, at: int) -> int:
        """Where the first match that begins at ``at`` or later is complete; beyond the text if there is none."""
        state, step, accepting = self.start, self.step, self.accepting
        for i, byte in enumerate(memoryview(data)[at:], at + 1):
            state = step[state + byte]
            if state >= accepting:
                return i
        return len(data) + 1


class Scanner:
    """All rules, compiled."""

    def __init__(self, rules: list) -> None:
        patterns = [pattern for _, pattern, _ in rules]
        self.rules = rules
        self.all = Dfa(patterns, anywhere=True)
        self.forth = [Dfa([p]) for p in patterns]
        self.back = [Dfa([p], backwards=True) for p in patterns]
        self.next = [Dfa([p], anywhere=True) for p in patterns]

    def scan(self, data: bytes) -> list[tuple[int, int, int]]:
        """Matches as (start, rule, end) in bytes, leftmost and without overlap for each rule.

        Ends reported after a rule's match may belong to matches that began inside it.
        The first of them prompts a search for the rule's next match behind it, and
        those before that match's end are passed over; so each stretch between two
        matches is read a fixed number of times.
        """
        step, accepting, state = self.all.step, self.all.accepting, self.all.start
        found, taken, due = [], [0] * len(self.rules), [0] * len(self.rules)
        left = iter(data)
        for byte in left:
            state = step[state + byte]
            if state >= accepting:
                end = len(data) - left.__length_hint__()
                for rule in self.all.rules[state]:
                    if end <= taken[rule]:
                        continue
                    if due[rule] <= taken[rule] > 0:
                        due[rule] = self.next[rule].first_end(data, taken[rule])
                    if end < due[rule]:
                        continue
                    start = end - self.back[rule].furthest(reversed(memoryview(data)[taken[rule] : end]))
                    taken[rule] = start + self.forth[rule].furthest(memoryview(data)[start:])
                    if self.rules[rule][2](data[start : taken[rule]]):
                        found.append((start, rule, taken[rule]))
        return sorted(found)


@lru_cache(maxsize=1)
def scanner() -> Scanner:
    """The scanner for ``RULES``, compiled once in each process."""
    return Scanner(RULES)


def in_characters(data: bytes, spans: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Spans in bytes as spans in code points."""
    if data.isascii() or not spans:
        return spans
    ends = np.frombuffer(data, np.uint8)
    before = np.concatenate([[0], np.cumsum((ends & 0xC0) != 0x80)])
    return [(int(before[a]), rule, int(before[b])) for a, rule, b in spans]


@F.arrow_udf(SPANS)
def find_secrets(texts: pa.Array) -> pa.Array:
    """Secrets in each text (as binary), by start and then in the order of ``RULES``.

    Positions count code points, the end exclusive.  NULL and empty texts have none.
    """
    rows = []
    for text in texts:
        data = text.as_py() or b""
        spans = in_characters(data, scanner().scan(data))
        rows.append([{"start": a, "kind": RULES[rule][0], "end": b} for a, rule, b in spans])
    return pa.array(rows, to_arrow_type(SPANS))
