"""Flat files of token ids for training, with the offsets of their documents.

A part of the corpus is two files: ``<part>.bin`` holds the ids of its documents one
after another as unsigned 16-bit integers (32-bit for vocabularies above 65,536), and
``<part>.idx`` holds, as 64-bit integers, the number of documents, their ids, and the
offset at which each starts and the last one ends. Parts follow each other in order of
document id; prefix sums over their sizes give each part's base.

Every attempt of a task writes files of its own name. The manifest, written by Spark
once all parts are done, names those of the attempts that counted, so a lost executor
or a second attempt never leaves a wrong or half-written part in the corpus.
"""

from __future__ import annotations

import os
import re
import uuid

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from aerolake.llm.bpe import encoder

#: Writing holds one text at a time, which leaves memory for remembering more fragments.
KEPT_FRAGMENTS = 500_000
_OUT_BYTES = 8 << 20
#: Stands for a missing document id in the index.
_NO_ID = -(1 << 63)
_MANIFEST = "part long, path string, n_docs long, n_tokens long"


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder given as a path or a URI."""
    folder = re.sub(r"^file:/+", "/", folder)
    if "://" not in folder:
        folder = os.path.abspath(folder)
    return fs.FileSystem.from_uri(folder)


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    in_order: bool = True,
    plain_specials: bool = False,
) -> DataFrame:
    """Encodes all texts, ends each with ``end_id``, and writes them below ``folder``.

    Returns the manifest: ``part``, ``path`` (without the endings), ``n_docs``,
    ``n_tokens`` and ``base``, the number of tokens in all parts before. With
    ``in_order`` documents are sorted by id, and rows of one id by text; else they stay
    where they are and nothing is shuffled. A null text is a document of the end id
    alone. Rows without an id come first. An empty table writes no parts."""
    source = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    if in_order:
        source = source.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")

    def write(batches):
        bpe = encoder(tokenizer_path, plain_specials, KEPT_FRAGMENTS)
        kind = "<u2" if bpe.vocab_size <= 1 << 16 else "<u4"
        end = np.array([end_id], "<u4").tobytes()
        store, root = open_folder(folder)
        part = TaskContext.get().partitionId()
        path = f"{root}/part-{part:06d}-{uuid.uuid4().hex}"
        doc_ids, offsets, out = [], [0], None
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                if out is None:
                    store.create_dir(root, recursive=True)
                    out = store.open_output_stream(f"{path}.bin", buffer_size=1 << 20)
                ids = np.frombuffer(bpe.encode(text.as_py() or "") + end, "<u4")
                out.write(ids.astype(kind).tobytes())
                doc_ids.append(doc_id.as_py() if doc_id.is_valid else _NO_ID)
                offsets.append(offsets[-1] + len(ids))
        if out is not None:
            out.close()
            with store.open_output_stream(f"{path}.idx") as index:
                index.write(np.array([len(doc_ids), *doc_ids, *offsets], "<i8").tobytes())
            row = [[part], [path], [len(doc_ids)], [offsets[-1]]]
            yield pa.record_batch([pa.array(x) for x in row], ["part", "path", "n_docs", "n_tokens"])

    source.mapInArrow(write, _MANIFEST).write.parquet(f"{folder}/manifest")
    return read_manifest(documents.sparkSession, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The parts of a written corpus in order, one row each, with their bases."""
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = spark.read.schema(_MANIFEST).parquet(f"{folder}/manifest")
    return parts.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def _mapped(store: fs.FileSystem, path: str, kind: str) -> np.ndarray:
    """A file's numbers: memory-mapped where the store is a mounted disk, else read."""
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, kind, "r")
    with store.open_input_file(path) as file:
        return np.frombuffer(file.read_buffer(), kind)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a written corpus: ``doc_id``, ``start``, ``n_tokens``, ``ids``.

    ``start`` counts the tokens of all documents before; ``ids`` are little-endian
    unsigned 32-bit integers and include the end id."""

    def read(batches):
        store, _ = open_folder(folder)
        for batch in batches:
            for part in batch.to_pylist():
                index = _mapped(store, f"{part['path']}.idx", "<i8")
                n = part["n_docs"]
                doc_ids, offsets = index[1 : n + 1], index[n + 1 :]
                size = store.get_file_info(f"{part['path']}.bin").size // part["n_tokens"]
                ids = _mapped(store, f"{part['path']}.bin", f"<u{size}")
                row = 0
                while row < n:
                    last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + _OUT_BYTES // 4, "right")) - 1)
                    block = ids[offsets[row] : offsets[last]].astype("<u4").tobytes()
                    cuts = (offsets[row : last + 1] - offsets[row]) * 4
                    found = pa.LargeBinaryArray.from_buffers(pa.large_binary(), last - row, [None, pa.py_buffer(cuts.tobytes()), pa.py_buffer(block)])
                    some = doc_ids[row:last]
                    columns = [pa.array(some, mask=some == _NO_ID), pa.array(part["base"] + offsets[row:last]), pa.array(np.diff(cuts) // 4)]
                    yield pa.record_batch([*columns, found.cast(pa.binary())], ["doc_id", "start", "n_tokens", "ids"])
                    row = last

    parts = read_manifest(spark, folder).select("path", "n_docs", "n_tokens", "base")
    # A row stands for a whole file, so Spark is told how many tasks to deal them to.
    return parts.repartition(max(1, parts.count())).mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def written_and_read(documents: DataFrame, folder: str, tokenizer_path: str, end_id: int = 0) -> DataFrame:
    """Writes the corpus to ``folder`` and returns each document's place and checksum."""
    write_token_files(documents, folder, tokenizer_path, end_id)
    found = read_token_files(documents.sparkSession, folder)
    return found.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
