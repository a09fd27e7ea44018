"""Chat formatting: conversations as budgeted training windows with a loss mask.

Prefix sums of the turns' tokens cut a conversation into spans of whole turns that
fit a budget.  Each window repeats the system turn and the last few turns before
its span as context; only the span's own assistant turns count toward the loss, so
each of them is learned once.  Windows are made by DataFrame functions: running sums
over a conversation's turns, never a whole conversation in one row.

A turn is written ``<|role|>text<|end|>``.  Inside texts and roles, every ``<`` and
``[`` is followed by a backslash and every other backslash is doubled, so no text can
hold a control string (``<|end|>``, ``</s>``, ``[INST]``), and ``unescaped`` restores it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from windward.llm.common import column

#: Tokens of a window, and of the repeated turns before its span.
BUDGET, HISTORY_TOKENS = 1_024, 256
#: Turns that a window repeats from before its span, at most.
HISTORY_TURNS = 2
#: Formatted characters up to which a conversation's digest is taken from one row.
ROW_CHARS = 1 << 23

_DIGESTS = [
    T.StructField("n_turns", T.LongType()),
    T.StructField("turns_sha256", T.StringType()),
    T.StructField("loss_chars", T.LongType()),
    T.StructField("loss_sha256", T.StringType()),
]


def escaped(text: Column) -> Column:
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), r"([<\[])", r"$1\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\|(\\)\\", "$1$2")


def tokens(text: Column) -> Column:
    """Estimated tokens: one for every four bytes, and four for the turn's marks."""
    return F.ceil(F.octet_length(text) / 4) + 4


def windows(
    turns: DataFrame,
    budget: int = BUDGET,
    history_tokens: int = HISTORY_TOKENS,
    history_turns: int = HISTORY_TURNS,
    counted: str | None = None,
) -> DataFrame:
    """Format ``turns`` (conv_id, turn, role, text) as training windows.

    Returns conv_id, window (from 0), text, and turns: for each turn in the text
    its position in the conversation, the place of its text (start and length in
    code points), whether it is repeated context, and whether it is in the loss.

    ``counted`` names a column with each turn's tokens as the trainer's tokenizer
    counts them, for the turn as it is written, marks and backslashes included.
    Without it, and where it is NULL, tokens are estimated from the text's bytes; code
    and digits often need more, so a window may then exceed the budget.

    A span exceeds its budget only where a single turn does.  The first turn is
    retained in every window if its role is ``system``.  Turns go by ``turn``, ties by
    role and text, repeated rows each as a turn of its own; NULL roles and texts
    count as empty, a NULL ``turn`` comes first, and rows with a NULL conv_id form
    one conversation.  Other columns are ignored.  An empty table gives no windows.
    """
    plain = turns.select(
        column(turns, "conv_id").alias("conv_id"),
        column(turns, "turn").alias("turn"),
        F.coalesce(column(turns, "role"), F.lit("")).alias("role"),
        F.coalesce(column(turns, "text"), F.lit("")).alias("text"),
        (column(turns, counted) if counted else F.lit(None)).cast("long").alias("tokens"),
    ).withColumn("tokens", F.coalesce("tokens", tokens(F.col("text"))))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = plain.withColumns({"position": F.row_number().over(order) - 1, "end": F.sum("tokens").over(so_far)})
    first = (F.col("position") == 0) & (F.col("role") == "system")
    ranked = ranked.withColumn("system", F.first(F.when(first, F.struct("text", "tokens"))).over(so_far))

    # A turn belongs to the budget's stretch in which it starts.  If it runs over
    # that stretch's end it is a span of its own, so no span of several turns does.
    room = F.greatest(F.lit(1), F.lit(budget - history_tokens) - F.coalesce("system.tokens", F.lit(0)))
    stretch = F.floor((F.col("end") - F.col("tokens")) / room)
    over = F.col("end") > (stretch + 1) * room
    spans = ranked.withColumn("span", F.struct(stretch.alias("stretch"), over.alias("over")))
    opens = F.lag("span").over(order).isNull() | (F.lag("span").over(order) != F.col("span"))
    spans = spans.withColumn("opens", opens)
    spans = spans.withColumn("window", F.sum(F.col("opens").cast("int")).over(so_far) - 1)

    # Each turn goes to its own window, and again to those that open shortly after it.
    def ahead(name: str, by: int) -> Column:
        return F.lead(name, by).over(order)

    again = [
        F.when(
            ahead("opens", by) & (ahead("end", by) - ahead("tokens", by) - F.col("end") + F.col("tokens") <= history_tokens) & ~first,
            ahead("window", by),
        )
        for by in range(1, history_turns + 1)
    ]
    copies = F.filter(F.array("window", *again), lambda w: w.isNotNull())
    dealt = spans.select("conv_id", "window", "position", "role", "text", "opens", "system", copies.alias("copies"))
    placed = dealt.select(
        "conv_id",
        F.explode("copies").alias("in_window"),
        "position",
        "role",
        "text",
        (F.col("window") != F.col("in_window")).alias("repeated"),
    )
    kept = dealt.where(F.col("opens") & (F.col("window") > 0) & F.col("system").isNotNull())
    kept = kept.select("conv_id", F.col("window").alias("in_window"), F.lit(0).alias("position"), F.lit("system").alias("role"), "system.text", F.lit(True).alias("repeated"))
    return _assembled(placed.union(kept))


def _assembled(placed: DataFrame) -> DataFrame:
    """One row per window: its turns in order, and where each text lies."""
    head, body, tail = F.concat(F.lit("<|"), escaped(F.col("role")), F.lit("|>")), escaped(F.col("text")), F.lit("<|end|>")
    parts = placed.select("conv_id", "in_window", "position", "repeated", "role", head.alias("head"), body.alias("body"))
    inside = Window.partitionBy("conv_id", "in_window").orderBy("position").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    size = F.length("head") + F.length("body") + F.length(tail)
    turn = F.struct(
        "position",
        (F.sum(size).over(inside) - F.length("body") - F.length(tail)).alias("start"),
        F.length("body").cast("long").alias("length"),
        "repeated",
        (~F.col("repeated") & (F.col("role") == "assistant")).alias("in_loss"),
        F.concat("head", "body", tail).alias("text"),
    )
    rows = parts.select("conv_id", "in_window", turn.alias("turn")).groupBy("conv_id", "in_window")
    rows = rows.agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    return rows.select(
        "conv_id",
        F.col("in_window").cast("int").alias("window"),
        F.array_join(F.col("turns.text"), "").alias("text"),
        F.transform("turns", lambda t: t.dropFields("text")).alias("turns"),
    )


def read_back(formatted: DataFrame) -> DataFrame:
    """The conversations' own turns, from the windows' texts and places alone.

    Returns conv_id, position, role, text, and in_loss.
    """
    turns = formatted.select("conv_id", F.col("text").alias("whole"), F.explode("turns").alias("t")).where("not t.repeated")
    text = unescaped(F.substring("whole", (F.col("t.start") + 1).cast("int"), F.col("t.length").cast("int")))
    before = F.substring_index(F.substring("whole", F.lit(1), F.col("t.start").cast("int")), "<|", -1)
    role = unescaped(F.substring(before, F.lit(1), F.length(before) - 2))
    return turns.select("conv_id", "t.position", role.alias("role"), text.alias("text"), "t.in_loss")


def _gathered(turns: DataFrame) -> DataFrame:
    """Digests of conversations that each fit in one row."""
    turn = F.struct("position", "whole", "loss")
    rows = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("t"))
    rows = rows.select("conv_id", F.size("t").cast("long").alias("n_turns"), F.array_join("t.whole", "").alias("whole"), F.array_join("t.loss", "").alias("loss"))
    return rows.select("conv_id", "n_turns", F.sha2("whole", 256).alias("turns_sha256"), F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"))


def _streamed(turns: DataFrame) -> DataFrame:
    """The same for conversations of any length: each is hashed turn by turn, in order.

    SHA-256 takes its input in sequence and Spark's ``sha2`` only a whole value, so this runs in Python.
    """
    schema = T.StructType([turns.schema["conv_id"], *_DIGESTS])
    form = to_arrow_schema(schema)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row() -> pa.RecordBatch:
            values = [conv, number, whole.hexdigest(), chars, loss.hexdigest()]
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(values, form)], schema=form)

        conv, number, chars, whole, loss = None, 0, 0, hashlib.sha256(), hashlib.sha256()
        for batch in batches:
            for its_conv, text, lost, size in zip(*batch.columns):
                if number and its_conv.as_py() != conv:
                    yield row()
                    number, chars, whole, loss = 0, 0, hashlib.sha256(), hashlib.sha256()
                conv, number, chars = its_conv.as_py(), number + 1, chars + size.as_py()
                whole.update(text.as_py())
                loss.update(lost.as_py())
        if number:
            yield row()

    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "position")
    plain = ordered.select("conv_id", F.col("whole").cast("binary"), F.col("loss").cast("binary"), F.length("loss").cast("long"))
    return plain.toDF("conv_id", "whole", "loss", "size").mapInArrow(hashed, schema)


def digests(formatted: DataFrame, row_chars: int = ROW_CHARS) -> DataFrame:
    """Per conversation: turns, their digest, the text under the loss and its digest, and formatted characters.

    Conversations of more than ``row_chars`` formatted characters are never gathered in a row.
    """
    loss = F.when(F.col("in_loss"), F.col("text")).otherwise("")
    turns = read_back(formatted).select("conv_id", "position", F.concat("role", F.lit("\n"), "text", F.lit("\n")).alias("whole"), loss.alias("loss"))
    sizes = formatted.groupBy(F.col("conv_id").alias("id")).agg(F.sum(F.length("text")).alias("formatted_chars")).checkpoint()
    long = sizes.where(F.col("formatted_chars") > row_chars)
    if long.isEmpty():
        found = _gathered(turns)
    else:
        is_long = turns.conv_id.eqNullSafe(long.id)
        found = _gathered(turns.join(long, is_long, "left_anti")).union(_streamed(turns.join(long, is_long, "left_semi")))
    return found.join(sizes, found.conv_id.eqNullSafe(sizes.id)).drop("id")
