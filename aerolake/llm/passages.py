"""Removes passages that an earlier document already has.

A passage is a run of 50 words. Three steps narrow down where one can recur:

1. Every passage has a key, the least hash among the 25-word phrases inside it, so equal
   passages have equal keys while a text has few different ones. Only keys that several
   documents share matter further. Copies of a whole document are settled here.
2. Passages under shared keys are confirmed by hash over all their words, which also
   gives the earliest document that has each.
3. Each document is cut where the hash of a passage is a confirmed one. An Aho-Corasick
   automaton of the document's own confirmed phrases proposes the places; the hashes
   alone decide.

Common passages are summed up before each shuffle, and no step gathers all documents
that share one.
"""

from __future__ import annotations

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.llm.storage import stored
from aerolake.llm.words import Words, exact_words, range_hashes, text_slices

PASSAGE_WORDS, PHRASE_WORDS = 50, 25


#: Turns every blank into a space.
_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")


def passages_of(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """First word and key of every passage that lies within one text."""
    n = len(words.hashes)
    if n < PASSAGE_WORDS:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    starts = np.arange(n - PHRASE_WORDS + 1)
    least = range_hashes(words.hashes, starts, starts + PHRASE_WORDS)
    covered, wanted = 1, PASSAGE_WORDS - PHRASE_WORDS + 1
    while covered < wanted:
        step = min(covered, wanted - covered)
        least = np.minimum(least[:-step], least[step:])
        covered += step
    first = np.flatnonzero(words.texts[: len(least)] == words.texts[PASSAGE_WORDS - 1 :])
    return first, least[first].view(np.int64)


def _lists(owners: np.ndarray, values: np.ndarray, n: int) -> pa.ListArray:
    """Distinct values of each owner as lists."""
    order = np.lexsort((values, owners))
    owners, values = owners[order], values[order]
    new = np.ones(len(values), bool)
    new[1:] = (owners[1:] != owners[:-1]) | (values[1:] != values[:-1])
    cuts = np.searchsorted(owners[new], np.arange(n + 1))
    return pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(values[new]))


def _keyed(batches):
    for batch in batches:
        for first, last, data, offsets in text_slices(batch.column(1)):
            words = exact_words(data, offsets)
            whole = range_hashes(words.hashes, words.firsts[:-1], words.firsts[1:]).view(np.int64)
            at, keys = passages_of(words)
            columns = [batch.column(0).slice(first, last - first), pa.array(whole), pa.array(words.counts), _lists(words.texts[at], keys, last - first)]
            yield pa.record_batch(columns, ["doc_id", "whole", "n_words", "keys"])


def _shared_passages(batches):
    for batch in batches:
        row_keys = batch.column(2)
        for first, last, data, offsets in text_slices(batch.column(1)):
            words = exact_words(data, offsets)
            at, keys = passages_of(words)
            owners, keep = words.texts[at], np.zeros(len(at), bool)
            cuts = np.searchsorted(owners, np.arange(last - first + 1))
            for row, (low, high) in enumerate(zip(cuts[:-1], cuts[1:])):
                keep[low:high] = np.isin(keys[low:high], row_keys[first + row].values.to_numpy())
            hashes = range_hashes(words.hashes, at[keep], at[keep] + PASSAGE_WORDS).view(np.int64)
            lists = _lists(owners[keep], hashes, last - first)
            ids = batch.column(0).slice(first, last - first).take(pa.array(np.repeat(np.arange(last - first), np.diff(lists.offsets.to_numpy()))))
            yield pa.record_batch([lists.flatten(), ids], ["passage", "doc_id"])


def covered_words(text_words: list[str], hashes: np.ndarray, confirmed: np.ndarray) -> np.ndarray:
    """Which words of one document lie in an occurrence of a confirmed passage.

    ``hashes`` are those of its passages by first word. The automaton holds one phrase in
    every 26 words of the stretches where a passage was first seen, so each passage
    there holds at least one; it then proposes the places of all further occurrences."""
    line = " " + " ".join(text_words) + " "
    spaces = np.concatenate([[0], np.cumsum([len(word) + 1 for word in text_words])])
    _, seen = np.unique(hashes, return_index=True)
    first = np.sort(seen[np.isin(hashes[seen], confirmed)])
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    stretches = np.split(first, np.flatnonzero(np.diff(first) > 1) + 1)
    for stretch in stretches:
        last = stretch[-1] + PASSAGE_WORDS - PHRASE_WORDS
        for at in {*range(stretch[0], last, PASSAGE_WORDS - PHRASE_WORDS + 1), last}:
            automaton.add_word(line[spaces[at] : spaces[at + PHRASE_WORDS] + 1], 1)
    automaton.make_automaton()
    ends = np.searchsorted(spaces, np.fromiter((end for end, _ in automaton.iter(line)), np.int64))
    near = np.zeros(len(text_words) + PASSAGE_WORDS + 1, np.int64)
    np.add.at(near, np.maximum(ends - PASSAGE_WORDS, 0), 1)
    np.add.at(near, ends - PHRASE_WORDS + 1, -1)
    places = np.flatnonzero(np.cumsum(near)[: len(hashes)] > 0)
    places = places[np.isin(hashes[places], confirmed)]
    marks = np.zeros(len(text_words) + 1, np.int64)
    np.add.at(marks, places, 1)
    np.add.at(marks, places + PASSAGE_WORDS, -1)
    return np.cumsum(marks)[:-1] > 0


def _cut(batches):
    for batch in batches:
        copied, confirmed = batch.column(2).to_pylist(), batch.column(3)
        for first, last, data, offsets in text_slices(batch.column(1)):
            words = exact_words(data, offsets)
            removed, kept = [], []
            for row in range(last - first):
                low, high = words.firsts[row], words.firsts[row + 1]
                own = data[offsets[row] : offsets[row + 1]].tobytes().translate(_TO_SPACE).decode("utf-8").split(" ")
                own = [word for word in own if word]
                if copied[first + row] and len(own) >= PASSAGE_WORDS:
                    removed.append(len(own))
                    own = []
                elif confirmed[first + row].is_valid and len(own) >= PASSAGE_WORDS:
                    starts = np.arange(high - low - PASSAGE_WORDS + 1)
                    hashes = range_hashes(words.hashes[low:high], starts, starts + PASSAGE_WORDS)
                    gone = covered_words(own, hashes.view(np.int64), confirmed[first + row].values.to_numpy())
                    removed.append(int(gone.sum()))
                    own = [word for word, out in zip(own, gone) if not out]
                else:
                    removed.append(0)
                kept.append(" ".join(own))
            columns = [batch.column(0).slice(first, last - first), pa.array(words.counts), pa.array(removed, pa.int64()), pa.array(kept, pa.string())]
            yield pa.record_batch(columns, ["doc_id", "n_words", "n_removed", "kept"])


def remove_repeated_passages(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cuts every word of a 50-word run that also starts in a document with a smaller id.

    Words are runs of anything but ASCII blanks, unchanged. Returns ``doc_id``, ``n_words``,
    ``n_removed`` and ``kept``, the words left, joined by single spaces. Runs are judged on
    the input, not on what other cuts leave, and a run repeated only within its own
    document stays. Null and empty texts have no words. Rows that share an id are one
    document to each other and lose nothing to one another; rows with a null id come back
    uncut. An empty table gives no rows; other columns are ignored."""
    source = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    keyed = stored(
        source.where("doc_id is not null").mapInArrow(_keyed, "doc_id long, whole long, n_words long, keys array<long>"), "passage-keys"
    )
    wholes = keyed.where(F.col("n_words") >= PASSAGE_WORDS).groupBy("whole", "n_words").agg(F.min("doc_id").alias("first"))
    copies = keyed.select("doc_id", "whole", "n_words").join(wholes, ["whole", "n_words"]).where("doc_id > first")
    copies = stored(copies.select("doc_id").distinct(), "copies")
    keys = keyed.join(copies, "doc_id", "left_anti").select("doc_id", F.explode("keys").alias("key"))
    common = keys.groupBy("key").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    marked = stored(keys.join(common.select("key"), "key").groupBy("doc_id").agg(F.collect_set("key").alias("keys")), "marked")
    passages = source.join(marked, "doc_id").mapInArrow(_shared_passages, "passage long, doc_id long")
    origins = passages.groupBy("passage").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    repeats = passages.join(origins.select("passage", "first"), "passage").where("doc_id > first")
    findings = repeats.groupBy("doc_id").agg(F.collect_set("passage").alias("confirmed")).withColumn("copied", F.lit(False))
    findings = findings.unionByName(copies.select("doc_id", F.lit(None).cast("array<long>").alias("confirmed"), F.lit(True).alias("copied")))
    return (
        source.join(findings, "doc_id", "left")
        .select("doc_id", "text", F.coalesce("copied", F.lit(False)).alias("copied"), "confirmed")
        .mapInArrow(_cut, "doc_id long, n_words long, n_removed long, kept string")
    )


def passage_digests(documents: DataFrame) -> DataFrame:
    """Per document how many words were cut, and a digest of those kept."""
    return remove_repeated_passages(documents).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.encode("kept", "UTF-8"), 256).alias("kept_sha256")
    )
