"""Exact duplicates of whole texts by Grace hashing.

Every task keeps an open-addressing table of distinct texts and compares complete
contents. Once the table is full, texts it does not hold go to spill files chosen by
hash bits, and each file is then treated the same way with the next bits. Copies of
a text in the table are absorbed at once, so a text that fills a third of the corpus
needs one slot. Tasks first do this to the rows they read, and only the survivors,
at most one row per text and task, are shuffled.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
from collections.abc import Iterable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TABLE_BYTES = 64 << 20
SPILL_FILES = 16
_ROW_COST = 200
_OUT_BYTES = 8 << 20

_SURVIVOR = pa.schema([("hash", pa.int64()), ("content", pa.binary()), ("keep_id", pa.int64()), ("size", pa.int64())])


class TextTable:
    """Open addressing with linear probing: hash, complete content, largest id, count."""

    def __init__(self) -> None:
        self.slots: list[int] = [-1] * 1024
        self.rows: list[list] = []
        self.bytes = 0

    def find(self, key: int, content: bytes) -> int:
        """The slot that holds the content, or else the free slot where it belongs."""
        mask = len(self.slots) - 1
        at = key & mask
        while (row := self.slots[at]) >= 0:
            if self.rows[row][0] == key and self.rows[row][1] == content:
                break
            at = (at + 1) & mask
        return at

    def absorb(self, record: list) -> bool:
        """Merges the record into the row with the same content, if there is one."""
        row = self.slots[self.find(record[0], record[1])]
        if row < 0:
            return False
        held = self.rows[row]
        held[2] = max((x for x in (held[2], record[2]) if x is not None), default=None)
        held[3] += record[3]
        return True

    def insert(self, record: list) -> None:
        if 2 * len(self.rows) >= len(self.slots):
            self.slots = [-1] * (2 * len(self.slots))
            for number, row in enumerate(self.rows):
                self.slots[self.find(row[0], row[1])] = number
        self.slots[self.find(record[0], record[1])] = len(self.rows)
        self.rows.append(record)
        self.bytes += len(record[1]) + _ROW_COST


def _batches(rows: Iterable[list]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[1])
        if size >= _OUT_BYTES:
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*held), _SURVIVOR)], schema=_SURVIVOR)
            held, size = [], 0
    if held:
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*held), _SURVIVOR)], schema=_SURVIVOR)


def _records(batches: Iterable[pa.RecordBatch]) -> Iterator[list]:
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            yield list(row)


class Spill:
    """One file of records in the task's own scratch folder, written in blocks."""

    def __init__(self, path: str) -> None:
        self.path, self.held, self.size = path, [], 0
        self.writer = pa.ipc.new_stream(path, _SURVIVOR)

    def add(self, record: list) -> None:
        self.held.append(record)
        self.size += len(record[1])
        if self.size >= 1 << 20:
            self.flush()

    def flush(self) -> None:
        for batch in _batches(self.held):
            self.writer.write_batch(batch)
        self.held, self.size = [], 0

    def read(self) -> Iterator[list]:
        self.flush()
        self.writer.close()
        with pa.OSFile(self.path) as source, pa.ipc.open_stream(source) as stream:
            yield from _records(stream)


def merge_records(records: Iterable[list], table_bytes: int = TABLE_BYTES, level: int = 0) -> Iterator[list]:
    """One record per distinct content, with the largest id and the summed count.

    Holds at most ``table_bytes`` of distinct contents (or a single longer one) at a
    time. Every pass settles at least one content, so it ends whatever the hashes."""
    table, spills = TextTable(), {}
    with tempfile.TemporaryDirectory(prefix="dedup-") as scratch:
        for record in records:
            if table.absorb(record):
                continue
            if table.bytes < table_bytes:
                table.insert(record)
                continue
            part = (record[0] >> (63 - 4 * (level % 15) - 4)) & (SPILL_FILES - 1)
            if part not in spills:
                spills[part] = Spill(os.path.join(scratch, f"{part}.arrow"))
            spills[part].add(record)
        yield from table.rows
        del table
        for part in sorted(spills):
            yield from merge_records(spills[part].read(), table_bytes, level + 1)


def normalised(text: str | None) -> bytes:
    """UTF-8 with A to Z lower-cased and nothing else; a null is an empty text."""
    return (text or "").encode("utf-8").lower()


def _of_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[list]:
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            content = normalised(text.as_py())
            yield [xxhash.xxh64_intdigest(content) >> 1, content, doc_id, 1]


def exact_duplicates(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", table_bytes: int = TABLE_BYTES
) -> DataFrame:
    """Which documents have equal texts, upper and lower case A to Z taken as equal.

    One row per input row: ``doc_id``, ``keep_id`` (the largest id among the equal
    texts), ``group_size``, ``kept`` and ``text_sha256`` of the normalised text.
    A null text counts as empty, and all empty texts are one group. Repeated rows of
    one document count each and are all kept or all dropped. A null id is below any
    other; a group of null ids alone keeps them. An empty table gives no rows, and
    other columns of the input are ignored."""
    source = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))

    def survivors(batches):
        yield from _batches(merge_records(_of_documents(batches), table_bytes))

    def groups(batches):
        for batch in _batches(merge_records(_records(batches), table_bytes)):
            digests = [hashlib.sha256(content.as_py()).hexdigest() for content in batch.column(1)]
            yield pa.record_batch([pa.array(digests), batch.column(2), batch.column(3)], ["text_sha256", "keep_id", "group_size"])

    def digests(batches):
        for batch in batches:
            found = [hashlib.sha256(normalised(text.as_py())).hexdigest() for text in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(found, pa.string())], ["doc_id", "text_sha256"])

    merged = (
        source.mapInArrow(survivors, "hash long, content binary, keep_id long, size long")
        .repartition("hash")
        .mapInArrow(groups, "text_sha256 string, keep_id long, group_size long")
    )
    return (
        source.mapInArrow(digests, "doc_id long, text_sha256 string")
        .join(merged, "text_sha256")
        .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
    )
