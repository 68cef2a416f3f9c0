"""Finds short benchmark items inside long documents by MinHash containment.

Items are grouped by size, a power of two of shingles. For each size, a document is
read as overlapping windows of twice that many shingles, so a window that holds an
item is at most four times as large as the item and their Jaccard similarity stays
high enough for MinHash, however long the document is. A window that shares one of
the minima of an item proposes the pair, and the exact share of the item's shingles
found in the whole document decides.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.llm.words import folded_words, text_slices

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
MINIMA = 48
#: Items whose signatures are held in memory at a time; more items mean more passes.
ITEMS_PER_PASS = 20_000

_SEEDS = np.random.default_rng(9).integers(1, 1 << 31, MINIMA, dtype=np.uint32) | np.uint32(1)


def _permuted(shingles: np.ndarray, number: int) -> np.ndarray:
    """One of the pseudo-random orders of 32-bit shingle hashes."""
    h = shingles * _SEEDS[number]
    return (h ^ (h >> np.uint32(15))) * np.uint32(0x2C1B3C6D)


def _size_class(n: int) -> int:
    """Exponent of the smallest power of two of at least ``n`` shingles."""
    return max(0, int(n - 1).bit_length())


class ItemIndex:
    """Shingle sets of the items, and for each size and order their minima, sorted."""

    def __init__(self, item_ids: list[int], texts: pa.Array):
        self.ids, self.sets = [], []
        for first, last, data, offsets in text_slices(texts):
            hashes, owners = folded_words(data, offsets).shingles(SHINGLE_WORDS)
            for row in range(first, last):
                own = np.unique(hashes[owners == row - first])
                if len(own):
                    self.ids.append(item_ids[row])
                    self.sets.append(own)
        classes = np.array([_size_class(len(s)) for s in self.sets], int)
        self.minima: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        for size in np.unique(classes):
            items = np.flatnonzero(classes == size)
            self.minima[int(size)] = tables = []
            for number in range(MINIMA):
                least = np.array([_permuted(self.sets[i].astype(np.uint32), number).min() for i in items], np.uint32)
                order = np.argsort(least, kind="stable")
                tables.append((least[order], items[order]))

    def proposals(self, hashes: np.ndarray, owners: np.ndarray, n_texts: int) -> np.ndarray:
        """Rows (text, item) whose window and item share a minimum, each pair once."""
        if not self.minima or not len(hashes):
            return np.zeros((0, 2), int)
        small = hashes.astype(np.uint32)
        firsts = np.searchsorted(owners, np.arange(n_texts + 1))
        place = np.arange(len(small)) - firsts[owners]
        found = []
        for size, tables in self.minima.items():
            starts = np.flatnonzero(place % (1 << size) == 0)
            block_owner = owners[starts]
            joined = np.append(block_owner[1:] == block_owner[:-1], False)
            for number, (values, items) in enumerate(tables):
                least = np.minimum.reduceat(_permuted(small, number), starts)
                window = np.where(joined, np.minimum(least, np.append(least[1:], least[-1])), least)
                low = np.searchsorted(values, window, "left")
                hit = np.flatnonzero((low < len(values)) & (values[np.minimum(low, len(values) - 1)] == window))
                high = np.searchsorted(values, window[hit], "right")
                repeats = high - low[hit]
                at = np.repeat(low[hit], repeats) + np.arange(repeats.sum()) - np.repeat(np.cumsum(repeats) - repeats, repeats)
                found.append(np.stack([np.repeat(block_owner[hit], repeats), items[at]], 1))
        return np.unique(np.concatenate(found), axis=0)


def _search(index: ItemIndex, batches, containment: float):
    for batch in batches:
        ids = batch.column(0)
        rows, items, shares = [], [], []
        for first, last, data, offsets in text_slices(batch.column(1)):
            hashes, owners = folded_words(data, offsets).shingles(SHINGLE_WORDS)
            pairs = index.proposals(hashes, owners, last - first)
            for text in np.unique(pairs[:, 0]):
                held = np.unique(hashes[slice(*np.searchsorted(owners, [text, text + 1]))])
                for item in pairs[pairs[:, 0] == text, 1]:
                    share = float(np.isin(index.sets[item], held, assume_unique=True).mean())
                    if share >= containment:
                        rows.append(first + int(text))
                        items.append(index.ids[item])
                        shares.append(share)
        yield pa.record_batch(
            [ids.take(pa.array(rows, pa.int64())), pa.array(items, pa.int64()), pa.array(shares, pa.float64())],
            ["doc_id", "item_id", "containment"],
        )


def benchmark_matches(
    documents: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    containment: float = CONTAINMENT,
) -> DataFrame:
    """Documents that hold a benchmark item, one row per document and item.

    Returns ``doc_id``, ``item_id`` and ``containment``, the share (``containment`` or
    more) of the item's distinct five-word shingles that occur in the document. Words
    are runs of letters and digits; case and punctuation do not count. An item of one
    to four words is a single shingle that only a document of just these words holds.
    Null and empty texts hold nothing and are never found. Repeated documents give
    repeated rows, items that repeat id and text count once, and an empty table on
    either side gives no rows.

    Items are a stated query set: they are taken ``ITEMS_PER_PASS`` at a time, in the
    order of their ids, and every pass reads all documents. Only those items reach the
    tasks, so memory is bounded for any number of them."""
    source = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    chosen = items.select(F.col(item_id_col).cast("long").alias("id"), F.col(item_text_col).alias("text"))
    chosen = chosen.where("text is not null").distinct().orderBy("id", "text")
    found, done = None, 0
    while found is None or len(block) == ITEMS_PER_PASS:
        block = chosen.offset(done).limit(ITEMS_PER_PASS).collect()
        done += len(block)
        index = ItemIndex([r["id"] for r in block], pa.array([r["text"] for r in block], pa.string()))
        shared = documents.sparkSession.sparkContext.broadcast(index)

        def search(batches, shared=shared):
            yield from _search(shared.value, batches, containment)

        part = source.mapInArrow(search, "doc_id long, item_id long, containment double")
        found = part if found is None else found.unionAll(part)
    return found
