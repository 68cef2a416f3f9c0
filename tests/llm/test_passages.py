"""Cutting of repeated passages against a direct reading of its rule."""

from __future__ import annotations

import random
import re

from aerolake.llm.passages import PASSAGE_WORDS, remove_repeated_passages
from tests.conftest import data_dir, spark

__all__ = ["spark"]


def brute_force(rows):
    split = {i: re.findall(r"[^\x20\x09-\x0D]+", text or "") for i, text in rows}
    first = {}
    for i in sorted(split):
        for at in range(len(split[i]) - PASSAGE_WORDS + 1):
            first.setdefault(tuple(split[i][at : at + PASSAGE_WORDS]), i)
    result = {}
    for i, words in split.items():
        gone = [False] * len(words)
        for at in range(len(words) - PASSAGE_WORDS + 1):
            if first[tuple(words[at : at + PASSAGE_WORDS])] < i:
                gone[at : at + PASSAGE_WORDS] = [True] * PASSAGE_WORDS
        result[i] = (len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g))
    return result


def check(spark, rows):
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept"]) for r in remove_repeated_passages(documents).collect()}
    assert got == brute_force(rows)
    return got


def test_made_up_passages(spark):
    """Passages of exactly 50 words and near it, in parts, twice in one text, and in chains."""
    draw = random.Random(3)
    words = lambda n: [draw.choice("abcdefghij") * draw.randint(1, 4) for _ in range(n)]
    shared = [words(n) for n in (49, 50, 51, 120, 300)]
    rows = [(0, None), (1, ""), (2, " ".join(shared[3])), (3, " ".join(shared[3])), (4, "é x " * 200), (5, "é x " * 70)]
    for i in range(6, 60):
        parts = []
        for _ in range(draw.randint(1, 4)):
            own = draw.choice(shared)
            cut = draw.randint(0, len(own) // 2)
            parts += words(draw.randint(0, 30)) + own[cut : cut + draw.randint(45, 200)] * draw.randint(1, 2)
        rows.append((i, draw.choice([" ", "\n", " \t"]).join(parts)))
    got = check(spark, rows)
    assert got[3][1] == 120 and got[2][1] == 0 and sum(g[1] > 0 for g in got.values()) > 20


def test_odd_documents(spark):
    rows = spark.read.parquet(f"{data_dir('odd')}/documents.parquet").select("doc_id", "text").collect()
    check(spark, [tuple(r) for r in {r["doc_id"]: r for r in rows if r["doc_id"] is not None}.values()])


def test_empty_table(spark):
    assert check(spark, []) == {}
