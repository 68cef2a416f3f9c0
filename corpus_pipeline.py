"""From raw documents to token ids: the stages of a training corpus, in order.

Each stage takes what the one before kept, and is written as Parquet before the next
one starts, so a lost executor costs at most the running stage. All stages but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.llm.bpe import encode_texts
from aerolake.llm.contamination import benchmark_matches
from aerolake.llm.exact_dedup import exact_duplicates
from aerolake.llm.jobs import tokenizer_file
from aerolake.llm.language import UNKNOWN, held_out, predict_language, train_network
from aerolake.llm.near_dedup import near_duplicates
from aerolake.llm.storage import stored


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    return docs.join(ids.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def with_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents whose language cannot be told, those without text or a letter.

    Without any labelled document to learn from, all others stay as well."""
    network = train_network(docs.where(~held_out()))
    if network is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = predict_language(docs, network)
    return _without(docs, found.where(F.col("lang_pred") == UNKNOWN))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one row of each text, also if several rows share an id."""
    lowered = F.translate(F.coalesce("text", F.lit("")), ascii_uppercase, ascii_lowercase)
    marked = docs.withColumn("text_sha256", F.sha2(F.encode(lowered, "UTF-8"), 256))
    copies = exact_duplicates(docs).where("not kept").select("doc_id", "text_sha256")
    left = marked.join(copies, ["doc_id", "text_sha256"], "left_anti")
    repeated = docs.groupBy("doc_id").count().where("count > 1").select(F.col("doc_id").alias("id"))
    same = F.col("doc_id").eqNullSafe(F.col("id"))
    once = left.join(repeated, same, "left_anti")
    return once.unionByName(left.join(repeated, same, "left_semi").dropDuplicates(["text_sha256"])).select(docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return _without(docs, near_duplicates(docs).where("not kept"))


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold an item of the benchmark."""
    return _without(docs, benchmark_matches(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document that is left, and the text decoded from them."""
    return encode_texts(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("language", with_known_language),
    ("exact duplicates", without_copies),
    ("near duplicates", without_near_copies),
    ("benchmark", without_benchmark),
    ("encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a data folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"stage-{name.replace(' ', '-')}")
    return docs
