"""Repair of conversations whose turns are missing, repeated, blank or under the wrong role.

A sound conversation is an optional system turn followed by pairs of a user's and an
assistant's turn.  Repair finds the cheapest edits that make one: keep a turn, give
it another role, delete it, or insert an empty one.

The repair grammar is in Chomsky normal form.  Its symbols are pairs of states (start,
after a system, user or assistant turn): the symbol (p, q) derives a span of turns
whose repair leads from p to q, and (p, q) -> (p, r) (r, q).  A weighted CYK parse
fills a cell for every span with the least (cost, audit) of each symbol, shorter
spans first; insertions are closed over in the cells of single turns.  Such cells
combine in the same way whatever they span, so long conversations are parsed in
pieces, side by side, and the pieces' cells are parsed in turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type

from windward.llm.common import column, written

#: Turn numbers that one piece of a conversation spans.
PIECE_TURNS = 256
#: Spans parsed together; longer rows of spans are parsed in groups, then group by group.
RUN = 16

#: State after each role's turn, from each state where that turn may come.
START, SYSTEM, USER, ASSISTANT = range(4)
STEPS = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
ENDS = (START, ASSISTANT)
NAMES = {"u": "user", "a": "assistant"}
#: Costs of edits; a truncated turn that stays costs ``TRUNCATED`` more.
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1

_BLANK = r"^[\x20\x09-\x0D]*$"
_UNFINISHED = r"[^.!?\x20\x09-\x0D][\x20\x09-\x0D]*$"

Cell = dict[tuple[int, int], tuple[int, str]]


def _least(options) -> Cell:
    found: Cell = {}
    for symbol, value in options:
        if symbol not in found or value < found[symbol]:
            found[symbol] = value
    return found


def _pairs(left: Cell, right: Cell):
    """All ways to derive two neighbouring spans together."""
    for (p, r), (cost, audit) in left.items():
        for q in range(4):
            if (r, q) in right:
                more, rest = right[r, q]
                yield (p, q), (cost + more, audit + rest)


def _insertions() -> Cell:
    """The cheapest insertions that lead from one state to another, none included."""
    cell: Cell = {(p, p): (0, "") for p in range(4)}
    one = cell | {(p, q): (INSERT, "I") for (p, role), q in STEPS.items() if role in NAMES}
    while (more := _least([*cell.items(), *_pairs(cell, one)])) != cell:
        cell = more
    return cell


INSERTIONS = _insertions()


@lru_cache(maxsize=None)
def turn_cell(code: str) -> Cell:
    """The cell of one turn, given its role's first letter: a capital if truncated, ``-`` if it must go."""
    edits = [((p, p), (DELETE, "D")) for p in range(4)]
    if code != "-":
        more = TRUNCATED if code.isupper() else 0
        for (p, role), q in STEPS.items():
            if role == code.lower():
                edits.append(((p, q), (KEEP + more, "K")))
            if role in NAMES:
                edits.append(((p, q), (REROLE + more, "R")))
    return _least(_pairs(_least(_pairs(INSERTIONS, _least(edits))), INSERTIONS))


def parsed(cells: list[Cell]) -> Cell:
    """The cell of the whole span that the neighbouring ``cells`` make up."""
    while len(cells) > RUN:
        cells = [parsed(cells[at : at + RUN]) for at in range(0, len(cells), RUN)]
    spans = {(i, i + 1): cell for i, cell in enumerate(cells)}
    for length in range(2, len(cells) + 1):
        for i in range(len(cells) - length + 1):
            j = i + length
            spans[i, j] = _least(o for k in range(i + 1, j) for o in _pairs(spans[i, k], spans[k, j]))
    return spans.get((0, len(cells)), INSERTIONS)


@lru_cache(maxsize=100_000)
def _piece_cell(codes: str) -> Cell:
    return parsed([turn_cell(code) for code in codes])


def edits(codes: str, audit: str) -> Iterator[tuple[int | None, str, str | None]]:
    """For each edit of ``audit``: the turn it takes (NULL if inserted), its letter, and the role if a new one."""
    state, turn = START, 0
    for edit in audit:
        at = None if edit == "I" else turn
        turn += edit != "I"
        if edit == "D":
            yield at, edit, None
            continue
        role = codes[at].lower() if edit == "K" else "a" if state == USER else "u"
        state = STEPS[state, role]
        yield at, edit, None if edit == "K" else NAMES[role]


def _struct(**fields: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(name, kind) for name, kind in fields.items()])


_CELL = T.ArrayType(_struct(p=T.IntegerType(), q=T.IntegerType(), cost=T.LongType(), audit=T.StringType()))
_PLAN = _struct(cost=T.LongType(), audit=T.StringType())
_EDITS = T.ArrayType(_struct(at=T.LongType(), edit=T.StringType(), role=T.StringType()))


@F.arrow_udf(_CELL)
def _cells(codes: pa.Array) -> pa.Array:
    rows = [[{"p": p, "q": q, "cost": c, "audit": a} for (p, q), (c, a) in _piece_cell(x).items()] for x in codes.to_pylist()]
    return pa.array(rows, to_arrow_type(_CELL))


@F.arrow_udf(_PLAN)
def _cheapest(pieces: pa.Array) -> pa.Array:
    found = []
    for cells in pieces.to_pylist():
        whole = parsed([{(x["p"], x["q"]): (x["cost"], x["audit"]) for x in cell} for cell in cells])
        cost, audit = min(whole[START, end] for end in ENDS if (START, end) in whole)
        found.append({"cost": cost, "audit": audit})
    return pa.array(found, to_arrow_type(_PLAN))


@F.arrow_udf(_EDITS)
def _edits(codes: pa.Array, audits: pa.Array) -> pa.Array:
    rows = [[dict(zip(("at", "edit", "role"), e)) for e in edits(c, a)] for c, a in zip(codes.to_pylist(), audits.to_pylist())]
    return pa.array(rows, to_arrow_type(_EDITS))


def _marked(turns: DataFrame) -> DataFrame:
    """Turns with their piece, their place in it and their first fault."""
    key = F.struct(column(turns, "conv_id").alias("conv_id"))  # unlike a bare NULL, it equals itself in joins
    rows = turns.select(
        key.alias("key"),
        column(turns, "turn").cast("long").alias("turn"),
        F.coalesce(column(turns, "role"), F.lit("")).alias("role"),
        F.coalesce(column(turns, "text"), F.lit("")).alias("text"),
    )
    first = F.lit(-(1 << 63)).cast("long")
    rows = rows.withColumns({
        "when": F.coalesce("turn", first),
        "piece": F.coalesce(F.floor(F.col("turn") / PIECE_TURNS), first),
        "digest": F.sha2("text", 256),
        "blank": F.col("text").rlike(_BLANK),
    })
    rows = written(rows, "turns")
    # Copies are counted before they are shuffled; only turns said more than once are looked up.
    said = rows.groupBy("key", "role", "digest").agg(F.min("when").alias("first"), F.count("*").alias("copies"))
    rows = rows.join(said.where("copies > 1").drop("copies"), ["key", "role", "digest"], "left")
    inside = Window.partitionBy("key", "piece").orderBy("when", "role", "text")
    before = F.lag(F.struct("when", "role", "digest")).over(inside)
    again = (F.col("when") > F.col("first")) | (before == F.struct("when", "role", "digest"))
    fault = (
        F.when(F.col("blank"), "blank")
        .when(F.coalesce(again, F.lit(False)), "duplicate")
        .when(F.col("text").rlike(_UNFINISHED), "truncated")
    )
    return rows.select(
        "key", "piece", (F.row_number().over(inside) - 1).cast("long").alias("at"), "turn", "role", "text", fault.alias("fault"),
        F.coalesce(F.col("turn") != F.lag("turn").over(inside), F.col("turn").isNotNull()).alias("new"),
    )


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Repair ``turns`` (conv_id, turn, role, text) at the least cost.

    Returns the repaired turns and a report.

    Repaired turns: conv_id, position (from 0), edit (``K`` kept, ``R`` with a new role,
    ``I`` inserted, ``D`` deleted), role and text.  Deleted turns stay in the table, so
    that what was removed can be seen, and take a position too.

    Report, one row for each conversation: conv_id; gaps (numbers missing between its
    first and last turn); turns by their first fault: blank, duplicate (role and text
    occurred earlier), truncated (no final ``.``, ``!`` or ``?``); illegal (neighbouring
    roles that may not follow each other); the repair's cost and audit, the edits'
    letters in order.  Of equally cheap repairs the first audit in ASCII order is taken.

    Turns go by ``turn``, ties by role and text; a NULL ``turn`` comes first and counts for
    no gap.  NULL roles and texts count as empty, and a role that begins with none of
    the letters s, u and a can't be kept.  Rows with a NULL conv_id form one conversation.
    Other columns are ignored.  ``conversations`` (conv_id) names conversations to
    report on even if they have no turns; those need no edits.

    A conversation's texts are never gathered; its audit, a letter a turn, is.
    """
    rows = written(_marked(turns), "marked-turns")
    initial = F.rpad(F.substring("role", 1, 1), 1, " ")
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    code = F.when(F.col("fault").isNull(), known).when(F.col("fault") == "truncated", F.upper(known)).otherwise("-")
    letters = F.array_sort(F.collect_list(F.struct("at", initial.alias("initial"), code.alias("code"))))

    def number(fault: str):
        return F.count_if(F.col("fault") == fault).alias(fault)

    pieces = rows.groupBy("key", "piece").agg(
        letters.alias("letters"), number("blank"), number("duplicate"), number("truncated"),
        F.min("turn").alias("low"), F.max("turn").alias("high"), F.count_if("new").alias("turns"),
    )
    pieces = pieces.withColumns({"initials": F.array_join("letters.initial", ""), "codes": F.array_join("letters.code", "")})
    pieces = pieces.withColumn("cells", _cells("codes")).drop("letters")
    piece = F.struct("piece", "initials", "codes", "cells")
    found = pieces.groupBy("key").agg(
        F.array_sort(F.collect_list(piece)).alias("pieces"),
        *[F.sum(n).alias(n) for n in ("blank", "duplicate", "truncated", "turns")],
        F.coalesce(F.max("high") - F.min("low") + 1, F.lit(0)).alias("span"),
    )
    found = found.withColumns({"plan": _cheapest("pieces.cells"), "initials": F.array_join("pieces.initials", "")})
    found = written(found.withColumn("pieces", F.transform("pieces", lambda p: p.dropFields("cells", "initials"))), "repairs")

    report = found.select(
        "key", (F.col("span") - F.col("turns")).alias("gaps"), "blank", "duplicate", "truncated",
        F.regexp_count("initials", F.lit("(?s)(?=..)(?!su|ua|au)")).cast("long").alias("illegal"), "plan.cost", "plan.audit",
    )
    if conversations is not None:
        named = conversations.select(F.struct(column(conversations, "conv_id").alias("conv_id")).alias("key")).distinct()
        report = named.join(report, "key", "left").fillna(0).fillna("", ["audit"])
    return _edited(rows, found), report.select("key.conv_id", *report.columns[1:])


def _edited(rows: DataFrame, found: DataFrame) -> DataFrame:
    """The turns that the repairs lead to."""
    codes = F.array_join("pieces.codes", "")
    steps = found.select("key", "pieces", F.posexplode(_edits(codes, F.col("plan.audit"))).alias("position", "e"))
    starts = F.aggregate(
        "pieces",
        F.struct(F.lit(0).cast("long").alias("end"), F.lit(None).cast("long").alias("piece"), F.lit(None).cast("long").alias("at")),
        lambda s, p: F.struct(
            (s["end"] + F.length(p["codes"])).alias("end"),
            F.when(F.col("e.at") >= s["end"], p["piece"]).otherwise(s["piece"]).alias("piece"),
            F.when(F.col("e.at") >= s["end"], F.col("e.at") - s["end"]).otherwise(s["at"]).alias("at"),
        ),
    )
    placed = steps.withColumn("place", starts).select("key", "position", "e.edit", F.col("e.role").alias("new_role"), "place.piece", "place.at")
    edited = placed.join(rows.select("key", "piece", "at", "role", "text"), ["key", "piece", "at"], "left")
    return edited.select(
        "key.conv_id", F.col("position").cast("long").alias("position"), "edit",
        F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    )


def text_digests(repaired: DataFrame) -> DataFrame:
    """``repaired_sha256`` of each conversation: its remaining turns as ``role:text``, joined by line feeds.

    SHA-256 takes its input in sequence, so each conversation is hashed turn by turn, in
    order; no text is held longer than that.
    """
    left = repaired.where("edit != 'D'").select("conv_id", "position", F.concat_ws(":", "role", "text").cast("binary").alias("turn"))
    schema = T.StructType([repaired.schema["conv_id"], T.StructField("repaired_sha256", T.StringType())])
    form = to_arrow_schema(schema)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, digest = None, None
        for batch in batches:
            ids, done = [], []
            for its_conv, turn in zip(batch.column(0).to_pylist(), batch.column(2)):
                if digest is None or its_conv != conv:
                    if digest is not None:
                        ids.append(conv)
                        done.append(digest.hexdigest())
                    conv, digest = its_conv, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(turn.as_buffer())
            yield pa.RecordBatch.from_arrays([pa.array(ids, form[0].type), pa.array(done)], schema=form)
        if digest is not None:
            yield pa.RecordBatch.from_arrays([pa.array([conv], form[0].type), pa.array([digest.hexdigest()])], schema=form)

    return left.repartition("conv_id").sortWithinPartitions("conv_id", "position").mapInArrow(hashed, schema)
