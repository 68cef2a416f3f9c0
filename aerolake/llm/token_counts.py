"""Document lengths in flat token files that have no index.

Files are cut into blocks that tasks scan independently: one vectorised comparison
finds the end-of-document ids of a block. A document may begin in one block and end
several blocks later; prefix scans over the blocks of a file carry the position of the
last separator and the number of documents so far.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from aerolake.llm.storage import stored
from aerolake.llm.token_files import open_folder

BLOCK_BYTES = 16 << 20
BLOCKS_PER_TASK = 4


def document_lengths(
    spark: SparkSession, folder: str, end_id: int, id_bytes: int = 2, pattern: str = "*.bin", block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """The documents in all files of ``folder`` whose name fits ``pattern``.

    Returns ``file``, ``document`` (its number in the file, from 0), ``start`` (position of
    its first id), ``n_tokens`` (without the end id) and ``closed`` (false for ids after
    the last separator of a file). Ids are unsigned little-endian integers of
    ``id_bytes``. Two separators in a row hold a document of no tokens. Empty files and a
    folder without files give no rows; bytes that do not fill an id at the end of a
    file are ignored."""
    step = max(1, block_bytes // id_bytes)
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
    files = files.select(F.col("path").alias("file"), F.floor(F.col("length") / id_bytes).alias("ids")).where("ids > 0")
    blocks = files.select("file", F.explode(F.sequence(F.lit(0), F.col("ids") - 1, F.lit(step))).alias("first"), "ids")
    blocks = blocks.select("file", "first", F.least(F.lit(step), F.col("ids") - F.col("first")).alias("n"))

    def scan(batches):
        store, _ = open_folder(folder)
        for batch in batches:
            for block in batch.to_pylist():
                _, path = open_folder(block["file"])
                with store.open_input_file(path) as file:
                    ids = np.frombuffer(file.read_at(block["n"] * id_bytes, block["first"] * id_bytes), f"<u{id_bytes}")
                ends = block["first"] + np.flatnonzero(ids == end_id)
                row = [[block["file"]], [block["first"]], [block["first"] + block["n"]], [ends]]
                yield pa.record_batch([pa.array(row[0]), *map(pa.array, row[1:3]), pa.array(row[3], pa.list_(pa.int64()))], ["file", "first", "last", "ends"])

    # A row stands for a whole block, so Spark is told how many tasks to deal them to.
    tasks = -(-blocks.count() // BLOCKS_PER_TASK)
    scanned = stored(
        blocks.repartition(max(1, tasks)).mapInArrow(scan, "file string, first long, last long, ends array<long>"), "separators"
    )
    order = Window.partitionBy("file").orderBy("first")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    summary = scanned.select("file", "first", "last", F.size("ends").alias("n"), F.try_element_at("ends", F.lit(-1)).alias("end"))
    carried = summary.select(
        "file", "first",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("number"),
        (F.coalesce(F.max("end").over(before), F.lit(-1)) + 1).alias("start"),
    )
    starts = F.concat(F.array("start"), F.transform(F.slice("ends", 1, F.greatest(F.size("ends") - 1, F.lit(0))), lambda end: end + 1))
    closed = (
        scanned.join(carried, ["file", "first"]).where(F.size("ends") > 0)
        .select("file", "number", F.posexplode(F.arrays_zip(starts.alias("start"), F.col("ends").alias("end"))))
        .select(
            "file", (F.col("number") + F.col("pos")).alias("document"), F.col("col.start").alias("start"),
            (F.col("col.end") - F.col("col.start")).alias("n_tokens"), F.lit(True).alias("closed"),
        )
    )
    rest = summary.groupBy("file").agg(F.sum("n").alias("document"), (F.coalesce(F.max("end"), F.lit(-1)) + 1).alias("start"), F.max("last").alias("last"))
    opened = rest.where("last > start").select("file", "document", "start", (F.col("last") - F.col("start")).alias("n_tokens"), F.lit(False).alias("closed"))
    return closed.unionByName(opened)
