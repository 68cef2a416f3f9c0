"""Mixing sources to target weights by systematic sampling.

Every source is to give a share of all words that follows its weight, and every document
of a source is expected equally often. The expected copies of a source's documents are
summed up in order, starting from a random offset, and a document is taken once for each
whole number that the sum passes at it. So each document is taken as often as expected,
rounded up or down, and so is every run of neighbours. Documents are in order of size:
what a source gives then differs from its target by less than two of its longest
documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from aerolake.llm.positions import numbered
from aerolake.llm.storage import stored

#: Weights of the sources in order of their names, repeating.
WEIGHTS = (1, 2, 3)
#: How often a document may be taken at most.
MOST_COPIES = 3

_BLANKS = " \t\n\x0b\x0c\r"


def word_count(text: str) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    marks = F.regexp_replace(text, r"[^\x20\x09-\x0D]+", "x")
    return F.coalesce(F.length(F.translate(marks, _BLANKS, "")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, most: float = MOST_COPIES) -> DataFrame:
    """How many words each source is to give: ``source``, ``source_size``, ``target``.

    ``sizes`` has one row per source with its ``source_size``. The targets add up to all
    sizes and follow the weights, but none exceeds ``most`` times its source; what such a
    source can't give is shared by the others. With sources in the order in which they
    reach that bound, each one tells how many words a weight of 1 would be worth if all
    before it gave all they can; the greatest of these values is the right one."""
    name = F.col("source").asc_nulls_last()
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(Window.orderBy(name)) - 1) % len(weights) + 1)
    bounded = sizes.withColumn("weight", weight.cast("double")).withColumn("bound", F.col("source_size") * float(most))
    order = Window.orderBy(F.col("bound") / F.col("weight"), name)
    full = F.coalesce(F.sum("bound").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    levels = bounded.withColumn("level", (F.sum("source_size").over(everything) - full) / rest)
    worth = F.max("level").over(everything) * F.col("weight")
    return levels.select("source", "source_size", F.least(worth, "bound").alias("target"))


def mixing_plan(
    documents: DataFrame, weights: Sequence[float] = WEIGHTS, most: float = MOST_COPIES, seed: int = 0,
    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
) -> DataFrame:
    """How often each document is taken, one row per input row.

    Returns ``doc_id``, ``source``, ``size`` (its words), ``source_size``, ``target`` (its
    source's) and ``copies``. Null texts and texts without a word have size 0 and may be
    taken as well. Documents without a source form one of their own, which comes last.
    The same rows and ``seed`` always give the same mix; repeated rows are documents of
    their own, other columns are ignored, and an empty table gives no rows."""
    sized = documents.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), word_count(text_col).alias("size"))
    placed = numbered(sized, "source", ["size", "doc_id"], "mixing-order")
    sizes = placed.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stored(source_targets(sizes, weights, most), "mixing-targets").withColumnRenamed("source", "name")
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1 << 32)) / float(1 << 32)
    expected = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    # Whole copies are set aside, so that large sums keep their precision.
    whole = F.floor(expected)
    part = expected - whole
    passed = F.floor(offset + (F.col("position") + 1) * part) - F.floor(offset + F.col("position") * part)
    return placed.join(targets, F.col("source").eqNullSafe(F.col("name"))).select(
        "doc_id", "source", "size", "source_size", "target", (whole + passed).alias("copies")
    )


def mixed_documents(documents: DataFrame, plan: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The mix itself: each document as often as ``plan`` takes it, with its number as ``copy``.

    Document ids must be unique; documents without an id are left out."""
    taken = plan.where("copies > 0").select(F.col("doc_id").alias(id_col), F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
    return documents.join(taken, id_col)


def mixed_words(documents: DataFrame) -> DataFrame:
    """The words that the mix takes of each document, beside its source's target."""
    return mixing_plan(documents).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies"
    )
