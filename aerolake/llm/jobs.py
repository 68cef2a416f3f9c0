"""Ready-made jobs over the documents of a data folder: ``(spark, data_dir) -> DataFrame``.

Vocabulary files are taken from the folder that the environment variable
``TOKENIZER_DIR`` names; call the operators themselves for another place."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from aerolake.llm.bpe import encoding_digests
from aerolake.llm.contamination import benchmark_matches
from aerolake.llm.exact_dedup import exact_duplicates
from aerolake.llm.language import identify_languages
from aerolake.llm.mixing import mixed_words
from aerolake.llm.near_dedup import near_duplicates
from aerolake.llm.passages import passage_digests
from aerolake.llm.personal_data import personal_data_summary
from aerolake.llm.storage import new_folder
from aerolake.llm.token_files import written_and_read
from aerolake.llm.whitening import whiten


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the passages that earlier ones have."""
    return passage_digests(_documents(spark, data_dir))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates each document belongs to."""
    return near_duplicates(_documents(spark, data_dir))


def encoding_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's tokens and of the text decoded from them."""
    return encoding_digests(_documents(spark, data_dir), tokenizer_file("word_bpe_49k.json"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of each document."""
    return identify_languages(_documents(spark, data_dir))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of several documents with the same text stays."""
    return exact_duplicates(_documents(spark, data_dir))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data found in each document."""
    return personal_data_summary(_documents(spark, data_dir))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold an item of the benchmark."""
    return benchmark_matches(_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def token_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the corpus as token files and returns each document's place in them."""
    return written_and_read(_documents(spark, data_dir), new_folder(spark, "token-corpus"), tokenizer_file("byte_bpe_50k.json"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that a mix of all sources takes of each document."""
    return mixed_words(_documents(spark, data_dir))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding on the strongest principal components of all."""
    return whiten(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
