"""Repairing the structure of conversations at the least cost.

A sound conversation may start with a system message and then alternates between user
and assistant, who has the last word. Damaged ones are parsed with a grammar of repairs.
A symbol stands for a stretch of edited rows that leads from one speaker to another; a
rule either edits a single row (keep, re-role, delete) or joins two neighbouring
stretches that meet at the same speaker. Missing messages can be inserted anywhere, by
closing every stretch under insertion. A table holds, for each stretch and symbol, the
cheapest edits and, among equally cheap ones, the first in ASCII order.

Stretches are joined bottom-up by their length: rows, pairs of them, pairs of pairs and
so on. Since the speaker between two stretches is part of both symbols, any place to
split a stretch finds the same least cost, so one place is enough. A very long
conversation is cut into blocks that tasks parse independently; their tables are joined
in the same way. Texts stay out of this: rows are parsed by one letter each.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.llm.positions import numbered
from aerolake.llm.storage import stored

#: Costs of the edits, and of a truncated message that stays.
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
BLOCK_ROWS = 64

#: Who spoke last: nobody, system, user or assistant; and who may speak next.
START, SYSTEM, USER, ASSISTANT = range(4)
_NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
_ENDS = (START, ASSISTANT)
_ROLES = {USER: "user", ASSISTANT: "assistant"}

Table = dict[tuple[int, int], tuple[int, str]]

_BLANKS = " \t\n\x0b\x0c\r"
_ORDER = ("turn", "role", "head", "digest")
#: Steps of applying an audit to a conversation, in order.
_FIRST, _ROW, _LAST = range(3)
_NOTHING = hashlib.sha256(b"").hexdigest()


def joined(left: Table, right: Table) -> Table:
    """Cheapest edits for two neighbouring stretches together.

    Two equally cheap audits of one stretch never start alike up to the end of one (the
    longer would hold more insertions), so the first in order stays first when edits of
    the next stretch follow."""
    best: Table = {}
    for (start, middle), (cost, audit) in left.items():
        for (other, end), (more, rest) in right.items():
            if other == middle:
                found = (cost + more, audit + rest)
                if (start, end) not in best or found < best[start, end]:
                    best[start, end] = found
    return best


def _insertions() -> Table:
    """Edits without a row: any number of insertions, closed under joining."""
    closed: Table = {(state, state): (0, "") for state in range(4)}
    single = {(a, b): (INSERT, "I") for (a, role), b in _NEXT.items() if role != "s"}
    for _ in range(4):
        for ends, found in joined(closed, single).items():
            closed[ends] = min(found, closed.get(ends, found))
    return closed


INSERTIONS = _insertions()


@lru_cache(maxsize=256)
def row_table(code: str) -> Table:
    """Edits of one row, with insertions before and after it.

    ``code`` is the first letter of its role (``x`` for roles that don't fit), in upper case
    if its text is truncated, or ``-`` if the row has to go."""
    table: Table = {(state, state): (DELETE, "D") for state in range(4)}
    if code != "-":
        more = TRUNCATED if code.isupper() else 0
        for (state, role), then in _NEXT.items():
            if role != "s":
                table[state, then] = (REROLE + more, "R")
        for state in range(4):
            then = _NEXT.get((state, code.lower()))
            if then is not None:
                table[state, then] = (more, "K")
    return joined(joined(INSERTIONS, table), INSERTIONS)


def parsed(tables: list[Table]) -> Table:
    """The table of a whole run of stretches, joined pair by pair."""
    while len(tables) > 1:
        tables = [joined(*tables[i : i + 2]) if i + 1 < len(tables) else tables[i] for i in range(0, len(tables), 2)]
    return tables[0]


@lru_cache(maxsize=1 << 14)
def _coded_table(codes: str) -> Table:
    return parsed([row_table(code) for code in codes])


_CELL = "array<struct<start int, end int, cost long, audit string>>"


def _written(table: Table) -> list[dict]:
    return [{"start": s, "end": e, "cost": cost, "audit": audit} for (s, e), (cost, audit) in table.items()]


def _parse_blocks(batches):
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())]))
    for batch in batches:
        tables = []
        for part in batch.column(2):
            part = part.as_py()
            if isinstance(part, str):
                tables.append(_written(_coded_table(part)))
            else:
                stretches = [{(c["start"], c["end"]): (c["cost"], c["audit"]) for c in cells["cells"]} for cells in part]
                tables.append(_written(parsed(stretches)))
        yield pa.record_batch([batch.column(0), batch.column(1), pa.array(tables, kind)], ["conv_id", "block", "cells"])


def _cheapest_edits(blocks: DataFrame) -> DataFrame:
    """``conv_id``, ``cost`` and ``audit`` from the ``codes`` of each ``block`` of rows."""
    schema = f"conv_id long, block long, cells {_CELL}"
    tables = stored(blocks.select("conv_id", "block", "codes").mapInArrow(_parse_blocks, schema), "repair-tables")
    while not tables.where("block > 0").isEmpty():
        runs = F.array_sort(F.collect_list(F.struct("block", "cells")))
        longer = tables.groupBy("conv_id", F.floor(F.col("block") / BLOCK_ROWS).alias("next")).agg(runs.alias("runs"))
        tables = stored(longer.mapInArrow(_parse_blocks, schema), "repair-tables")
    whole = F.filter("cells", lambda cell: (cell["start"] == START) & cell["end"].isin(*_ENDS))
    best = F.array_min(F.transform(whole, lambda cell: F.struct(cell["cost"].alias("cost"), cell["audit"].alias("audit"))))
    return tables.select("conv_id", F.inline(F.array(best)))


def _with_faults(rows: DataFrame) -> DataFrame:
    """Adds ``position``, the first letter of the role and the first fault of each row."""
    light = rows.select("conv_id", *_ORDER, F.left("role", F.lit(1)).alias("initial"), F.right(F.rtrim("text", F.lit(_BLANKS)), F.lit(1)).alias("last"))
    placed = numbered(light, "conv_id", _ORDER, "repair-order")
    message = F.struct("role", "digest")
    repeated = stored(
        placed.groupBy("conv_id", message.alias("message")).agg(F.min("position").alias("first"), F.count("*").alias("n")).where("n > 1")
        .select(F.col("conv_id").alias("conv"), F.col("message.role").alias("said_by"), F.col("message.digest").alias("said"), "first"),
        "repair-repeated",
    )
    same = placed["conv_id"].eqNullSafe(repeated["conv"]) & (placed["role"] == repeated["said_by"]) & (placed["digest"] == repeated["said"])
    fault = F.when(F.col("last") == "", "blank").when(F.col("position") > F.col("first"), "duplicate").when(~F.col("last").isin(*".!?"), "truncated")
    return placed.join(repeated, same, "left").select("conv_id", "turn", "position", "initial", fault.alias("fault"))


def _blocks(rows: DataFrame) -> DataFrame:
    """Runs of up to ``BLOCK_ROWS`` rows of a conversation: their ``codes``, and how many
    neighbours have roles that can't follow each other. The row after a block is looked at
    as well, so that no pair of neighbours is missed."""
    role = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("x")
    code = F.when(F.col("fault") == "truncated", F.upper(role)).when(F.col("fault").isNotNull(), "-").otherwise(role)
    own = F.floor(F.col("position") / BLOCK_ROWS)
    follows = (F.col("position") > 0) & (F.col("position") % BLOCK_ROWS == 0)
    shared = rows.select("conv_id", "position", "initial", code.alias("code"), F.explode(F.when(follows, F.array(own, own - 1)).otherwise(F.array(own))).alias("block"))
    runs = shared.groupBy("conv_id", "block").agg(F.array_sort(F.collect_list(F.struct("position", "code", "initial"))).alias("run"))
    pairs = F.zip_with(F.slice("run", F.lit(1), F.size("run") - 1), F.slice("run", F.lit(2), F.size("run")), lambda a, b: F.concat(a["initial"], b["initial"]))
    return runs.select(
        "conv_id", "block", F.array_join(F.transform(F.slice("run", 1, BLOCK_ROWS), lambda row: row["code"]), "").alias("codes"),
        F.size(F.filter(pairs, lambda pair: ~pair.isin("su", "ua", "au"))).alias("illegal"),
    )


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Applies audits to rows in order. A conversation starts with its audit, and ends with
    a row of its own that takes the last insertions."""
    conv, edits, speaker, place = None, iter(()), START, 0
    for batch in batches:
        out = []

        def say(edit: str, role: str | None, text: str) -> None:
            nonlocal speaker, place
            role = role or _ROLES[ASSISTANT if speaker == USER else USER]
            out.append((conv, place, edit, role, text))
            speaker, place = _NEXT[speaker, role[0]], place + 1

        for conv_id, step, audit, role, text in zip(*(column.to_pylist() for column in batch.columns)):
            if step == _FIRST:
                conv, speaker, place = conv_id, START, 0
                edits = (found.group() for found in re.finditer("I*[KRD]|I+$", audit))
                continue
            edit = next(edits, "")
            for _ in range(edit.count("I")):
                say("I", None, "")
            if edit[-1:] in ("K", "R"):
                say(edit[-1], role if edit[-1] == "K" else None, text)
        columns = list(zip(*out)) or [()] * 5
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()]
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, kinds)], ["conv_id", "place", "edit", "role", "text"])


def _digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest of each conversation's lines, which arrive in order and are never held together."""
    conv, digest = None, None
    for batch in batches:
        done = []
        for conv_id, place, role, text in zip(*(batch.column(name).to_pylist() for name in ("conv_id", "place", "role", "text"))):
            if place == 0:
                if digest is not None:
                    done.append((conv, digest.hexdigest()))
                conv, digest = conv_id, hashlib.sha256()
            digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
        yield _digests(done)
    if digest is not None:
        yield _digests([(conv, digest.hexdigest())])


def _digests(done: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch([pa.array([d[0] for d in done], pa.int64()), pa.array([d[1] for d in done], pa.string())], ["conv_id", "digest"])


def _ordered_rows(conversations: DataFrame) -> DataFrame:
    """Rows with all columns that decide their order."""
    text = F.coalesce("text", F.lit(" "))
    return conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"),
        F.left(text, F.lit(32)).alias("head"), F.md5(F.encode(text, "UTF-8")).alias("digest"), text.alias("text"),
    )


def _apply(rows: DataFrame, edits: DataFrame) -> DataFrame:
    """Repaired messages; those of a conversation are neighbours in one partition, in order."""
    marks = edits.select("conv_id", F.explode(F.array(F.lit(_FIRST), F.lit(_LAST))).alias("step"), "audit")
    script = rows.withColumn("step", F.lit(_ROW)).unionByName(marks, allowMissingColumns=True)
    in_order = script.repartition("conv_id").sortWithinPartitions("conv_id", "step", *_ORDER)
    return in_order.select("conv_id", "step", "audit", "role", "text").mapInArrow(
        _edited, "conv_id long, place long, edit string, role string, text string"
    )


def repair_conversations(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repaired messages, and a report on each conversation.

    ``conversations`` has columns ``conv_id``, ``turn``, ``role`` and ``text``; others are
    ignored. Rows are taken by turn, nulls first, then by role and text. A null role or
    text counts as one space. Faults are blank texts, messages that an earlier row of the
    conversation has word for word, and texts that do not end in ``.``, ``!`` or ``?``. The
    first two must be deleted; the others stay at a cost.

    Messages have ``conv_id``, ``place`` (from 0), ``edit`` (K kept, R re-roled, I inserted),
    ``role`` and ``text``. The report has ``conv_id``, ``gaps`` (turns missing between the
    first and the last), the number of ``blank``, ``duplicate`` and ``truncated`` rows (each
    counts once, by its first fault), ``illegal`` neighbours, ``cost``, ``audit`` (all edits in
    order, with D for deleted rows) and ``repaired_sha256``, the digest of the repaired
    ``role:text`` lines. Rows with a null ``conv_id`` are one conversation. An empty table
    gives no rows."""
    rows = _ordered_rows(conversations)
    faults = _with_faults(rows)
    blocks = stored(_blocks(faults), "repair-blocks")
    edits = _cheapest_edits(blocks)
    messages = _apply(rows, edits)
    span = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    counts = faults.groupBy("conv_id").agg(
        F.coalesce(span, F.lit(0)).alias("gaps"), *[F.count_if(F.coalesce(F.col("fault") == name, F.lit(False))).alias(name) for name in ("blank", "duplicate", "truncated")]
    )
    illegal = blocks.groupBy("conv_id").agg(F.sum("illegal").alias("illegal"))
    report = edits
    for part in (counts, illegal, messages.mapInArrow(_digested, "conv_id long, digest string")):
        part = part.withColumnRenamed("conv_id", "_conv")
        report = report.join(part, F.col("conv_id").eqNullSafe(F.col("_conv")), "left").drop("_conv")
    return messages, report.select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", F.coalesce("digest", F.lit(_NOTHING)).alias("repaired_sha256")
    )


def repair_report(conversations: DataFrame, known: DataFrame) -> DataFrame:
    """The report of :func:`repair_conversations` for every ``conv_id`` of ``known``; those
    of which no row is left need no repair."""
    _, report = repair_conversations(conversations)
    ids = known.select(F.col("conv_id").alias("_known")).distinct()
    nothing = {"audit": "", "repaired_sha256": _NOTHING}
    return ids.join(report, F.col("_known").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("_known").alias("conv_id"), *[F.coalesce(c, F.lit(nothing.get(c, 0))).alias(c) for c in report.columns[1:]]
    )
