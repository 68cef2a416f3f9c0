"""Near-duplicate documents by ProbMinHash sketches, banding and verification.

A document is a weighted set: its five-word shingles, weighted by how often each
occurs. The arrivals of a shingle form a Poisson process whose rate is its weight; every arrival
falls into one register of the sketch, and a register keeps the shingle that came
first. Two sketches agree in a register with the documents' probability Jaccard
similarity. A shingle is dropped once its next arrival comes after all registers are
taken, so a long document costs little more than one arrival per shingle. A text that
repeats shingles has a second sketch with all weights 1, so that it also meets documents
that are similar to it by plain sets, whatever it repeats.

Registers are cut into bands. Documents that share a band form a bucket and are
compared by exact Jaccard similarity with its most central document, the one that meets
the most others over all its buckets. An original is central among its edited copies, so
one comparison each joins them, however many they are. Documents of a bucket that are
still in different groups are then compared with each other, as far as their rarest
shingles allow them to be similar: two sets that overlap enough share one of those.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.llm.components import connected_components
from aerolake.llm.storage import stored
from aerolake.llm.words import folded_words, mix, text_slices

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: At a similarity of 0.8, one pair in 20,000 shares none of 25 bands of 5 registers with all weights 1.
BANDS, BAND_REGISTERS = 25, 5
REGISTERS = BANDS * BAND_REGISTERS

_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
_LOW = np.uint64(0xFFFFFFFF)


def weighted_shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text in order of text: text number, hash, weight.

    The weight grows with the logarithm of the count, so that a line repeated a thousand
    times does not hide the rest of its document."""
    hashes, owners = folded_words(data, offsets).shingles(SHINGLE_WORDS)
    order = np.lexsort((hashes, owners))
    hashes, owners = hashes[order], owners[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
    first = np.flatnonzero(new)
    return owners[first], hashes[first], 1 + np.log(np.diff(np.append(first, len(hashes))))


def prob_min_hash(owners: np.ndarray, hashes: np.ndarray, weights: np.ndarray, n_texts: int) -> np.ndarray:
    """Sketches of ``n_texts`` weighted sets: for each register the hash that came first.

    An arrival is one 64-bit number, its time (as the bits of a positive float, which
    sort like the float) above the shingle's hash, so the least number is the winner.
    An empty set has all registers empty."""
    registers = np.full(n_texts * REGISTERS, _EMPTY, np.uint64)
    time = np.zeros(len(hashes))
    state = hashes
    while len(hashes):
        state = mix(state + np.uint64(0x9E3779B97F4A7C15))
        uniform = ((state >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53)
        time = time - np.log(uniform) / weights
        register = (mix(state ^ np.uint64(0xD6E8FEB86659FD93)) % np.uint64(REGISTERS)).astype(np.int64)
        arrival = (time.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)) | (hashes & _LOW)
        np.minimum.at(registers, owners * REGISTERS + register, arrival)
        latest = registers.reshape(n_texts, REGISTERS).max(axis=1)
        alive = arrival < latest[owners]
        owners, hashes, weights, time, state = (x[alive] for x in (owners, hashes, weights, time, state))
    return (registers & _LOW).reshape(n_texts, REGISTERS)


def band_keys(sketches: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of each sketch."""
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), (len(sketches), BANDS)).copy()
    for part in range(BAND_REGISTERS):
        keys = mix(keys * np.uint64(0x100000001B3) + sketches[:, part::BAND_REGISTERS])
    return keys.view(np.int64)


def bag_hashes(owners: np.ndarray, hashes: np.ndarray, weights: np.ndarray, n_texts: int) -> np.ndarray:
    """One 64-bit number for each text's shingles and how often it has them."""
    bags = np.zeros(n_texts, np.uint64)
    np.add.at(bags, owners, mix(hashes ^ (weights.view(np.uint64) * np.uint64(0xFF51AFD7ED558CCD))))
    return bags


def _lists(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, data, offsets in text_slices(batch.column(1)):
            n = last - first
            owners, hashes, weights = weighted_shingles(data, offsets)
            sizes = np.bincount(owners, minlength=n)
            keys = band_keys(prob_min_hash(owners, hashes, np.ones(len(hashes)), n))
            repeating = np.unique(owners[weights > 1])
            within = np.isin(owners, repeating)
            places = np.searchsorted(repeating, owners[within])
            weighted = band_keys(prob_min_hash(places, hashes[within], weights[within], len(repeating)))
            bags = bag_hashes(owners, hashes, weights, n)
            some = np.flatnonzero(sizes)
            lists = list(keys[some])
            for place, row in zip(np.searchsorted(some, repeating), weighted):
                lists[place] = np.union1d(lists[place], row)
            ends = np.cumsum([0, *map(len, lists)])
            yield pa.record_batch(
                [
                    batch.column(0).slice(first, n).take(pa.array(some)),
                    pa.array(bags[some].view(np.int64)),
                    _lists(np.concatenate([np.zeros(0, np.int64), *lists]), ends),
                ],
                ["doc_id", "bag", "bands"],
            )


def _shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, data, offsets in text_slices(batch.column(1)):
            n = last - first
            owners, hashes, weights = weighted_shingles(data, offsets)
            ends = np.searchsorted(owners, np.arange(n + 1))
            bags = pa.array(bag_hashes(owners, hashes, weights, n).view(np.int64))
            yield pa.record_batch(
                [batch.column(0).slice(first, n), bags, _lists(hashes.astype(np.uint32).view(np.int32), ends)], ["doc_id", "bag", "shingles"]
            )


def _with_hubs(members: DataFrame) -> DataFrame:
    """Members of buckets with at least two documents, each with its bucket's most central one."""
    sizes = members.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    shared = stored(members.join(sizes, "key"), "shared")
    met = shared.groupBy("doc").agg(F.sum("size").alias("met"))
    hubs = shared.join(met, "doc").groupBy("key").agg(F.max_by("doc", F.struct("met", -F.col("doc"))).alias("hub"))
    return shared.select("key", "doc").join(hubs, "key")


def _unsettled(members: DataFrame, links: DataFrame) -> DataFrame:
    """Documents that share a bucket with one of another group and were not its hub.

    Returns ``doc`` and its ``component``."""
    groups = connected_components(links).select(F.col("node").alias("doc"), "component")
    placed = members.where("doc != hub").join(groups, "doc", "left").select("key", "doc", F.coalesce("component", "doc").alias("component"))
    mixed = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    return placed.join(mixed.select("key"), "key", "left_semi").select("doc", "component").distinct()


def _rare_pairs(unsettled: DataFrame, shingles: DataFrame, similarity: float) -> DataFrame:
    """All pairs (doc, hub) of different groups that can be similar enough.

    With shingles in one order, the rarest first, two sets that overlap by ``similarity``
    share a shingle among the first ones of each, and what follows the first shared one
    is long enough for the rest of the overlap. Neither test loses a similar pair."""
    sets = unsettled.join(shingles.withColumnRenamed("doc_id", "doc"), "doc")
    each = sets.select("doc", F.explode("shingles").alias("shingle"))
    counts = each.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    sizes = sets.select("doc", "component", F.size("shingles").alias("size"))
    common = each.join(counts, "shingle").groupBy("doc").agg(F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("common"))
    own = F.col("size") - F.size("common")
    first = F.floor((1 - similarity) * F.col("size") + 1e-6).cast("int") + 1
    rare = stored(
        common.join(sizes, "doc").where(first > own)
        .select("doc", "component", "size", own.alias("own"), F.posexplode(F.slice("common", F.lit(1), first - own)).alias("place", "entry"))
        .select("doc", "component", "size", (F.col("size") - F.col("own") - F.col("place")).alias("rest"), F.col("entry.shingle").alias("shingle")),
        "rare-shingles",
    )
    other = rare.select("shingle", F.col("doc").alias("hub"), F.col("component").alias("group"), F.col("size").alias("length"), F.col("rest").alias("left"))
    overlap = F.least("rest", "left")
    possible = overlap * (1 + similarity) + 1e-6 >= similarity * (F.col("size") + F.col("length"))
    return (
        rare.join(other, "shingle").where((F.col("doc") > F.col("hub")) & (F.col("component") != F.col("group")) & possible)
        .select("doc", "hub").distinct()
    )


def _similar(pairs: DataFrame, shingles: DataFrame, similarity: float) -> DataFrame:
    """Links between those pairs (doc, hub) whose shingle sets are similar enough."""
    left = shingles.select(F.col("doc_id").alias("doc"), F.col("shingles").alias("own"))
    right = shingles.select(F.col("doc_id").alias("hub"), F.col("shingles").alias("other"))
    common = F.size(F.array_intersect("own", "other"))
    return (
        pairs.join(right, "hub")
        .join(left, "doc")
        .where(common >= similarity * (F.size("own") + F.size("other") - common))
        .select(F.col("doc").alias("a"), F.col("hub").alias("b"))
    )


def near_duplicates(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = SIMILARITY
) -> DataFrame:
    """Groups of documents whose five-word shingle sets overlap by ``similarity`` or more.

    One row per distinct document id: ``doc_id``, ``class_id`` (the lowest id of its
    group), ``group_size`` and ``kept`` (whether it is that lowest id). Groups are closed
    over links, so two members need not be similar themselves. Words are runs of letters
    and digits; case and punctuation do not count, and a text of one to four words is one
    shingle. Null texts and texts without a word stand alone, and so does each row with a
    null id. Repeated rows of a document count once. If rows of one id differ in text, one
    of their texts is compared, the same in every run. Other columns are ignored."""
    source = documents.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")
    )
    sketched = source.mapInArrow(_sketched, "doc_id long, bag long, bands array<long>")
    sketches = stored(sketched.groupBy("doc_id").agg(F.max(F.struct("bag", "bands")).alias("text")).select("doc_id", "text.*"), "sketches")
    bags = sketches.groupBy("bag").agg(F.min("doc_id").alias("first"))
    copies = sketches.select("doc_id", "bag").join(bags, "bag").where("doc_id > first").select(
        F.col("doc_id").alias("a"), F.col("first").alias("b")
    )
    firsts = stored(sketches.join(bags.select(F.col("first").alias("doc_id")), "doc_id", "left_semi").select("doc_id", "bag", "bands"), "firsts")
    members = stored(_with_hubs(firsts.select(F.explode("bands").alias("key"), F.col("doc_id").alias("doc"))), "members")
    # The ids of documents that share a bucket grow with the corpus, so they are not broadcast.
    wanted = stored(firsts.select("doc_id", "bag").join(members.select(F.col("doc").alias("doc_id")).distinct(), "doc_id"), "wanted")
    shingled = source.mapInArrow(_shingled, "doc_id long, bag long, shingles array<int>")
    shingles = stored(shingled.join(wanted.hint("merge"), ["doc_id", "bag"]).dropDuplicates(["doc_id"]).drop("bag"), "shingles")
    near = _similar(members.where("doc != hub").select("doc", "hub").distinct(), shingles, similarity)
    links = stored(copies.unionByName(near), "near")
    unsettled = stored(_unsettled(members, links), "unsettled")
    if not unsettled.isEmpty():
        links = links.unionByName(_similar(_rare_pairs(unsettled, shingles, similarity), shingles, similarity))
    classes = connected_components(links).select(F.col("node").alias("doc_id"), "component")
    sizes = classes.groupBy("component").agg(F.count("*").alias("group_size"))
    grouped = classes.join(sizes, "component")
    class_id = F.coalesce("component", "doc_id")
    known = source.select("doc_id").distinct().join(grouped, "doc_id", "left").select(
        "doc_id", class_id.alias("class_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"), (class_id == F.col("doc_id")).alias("kept")
    )
    alone = documents.where(F.col(id_col).isNull()).select(
        F.lit(None).cast("long").alias("doc_id"), F.lit(None).cast("long").alias("class_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept")
    )
    return known.unionByName(alone)
