"""Language identification with a small convolutional network over bytes.

Filters of several widths slide over the bytes of a window, each filter's maximum goes
to a softmax over the languages, and a text's languages are scored by the mean over all
its windows. The network is trained with numpy on a bounded sample of labelled texts;
tasks then apply it to batches of fixed-length windows that cover every text whole.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.llm.storage import stored
from aerolake.llm.words import text_slices
from aerolake.operators.relational import top_n_per_group

WIDTHS, FILTERS, DEPTH = (2, 3, 4), 16, 6
WINDOW = 256
#: Labelled texts per language to learn from.
SAMPLE_TEXTS = 250
EPOCHS, BATCH, RATE = 4, 64, 0.004
UNKNOWN = "und"


class ByteNetwork:
    """Byte embedding, convolutions of several widths, maximum over time, softmax.

    All filters lie in one matrix as wide as the widest; a mask keeps the rest of the
    narrower ones at zero, so one matrix product does all convolutions."""

    def __init__(self, languages: list[str], seed: int = 6):
        random = np.random.default_rng(seed)
        self.languages = languages
        self.span = max(WIDTHS)
        self.mask = np.concatenate([np.repeat(np.arange(self.span * DEPTH)[:, None] < w * DEPTH, FILTERS, 1) for w in WIDTHS], 1)
        filters = random.normal(0, (self.span * DEPTH) ** -0.5, self.mask.shape) * self.mask
        self.weights = {
            "embedding": random.normal(0, 0.5, (256, DEPTH)).astype(np.float32),
            "filters": filters.astype(np.float32),
            "out": random.normal(0, 0.1, (self.mask.shape[1], len(languages))).astype(np.float32),
            "bias": np.zeros(len(languages), np.float32),
        }

    def responses(self, windows: np.ndarray) -> np.ndarray:
        """Every filter at every place of every window."""
        embedded = self.weights["embedding"][windows].reshape(len(windows), -1)
        seen = np.lib.stride_tricks.sliding_window_view(embedded, self.span * DEPTH, axis=1)[:, ::DEPTH]
        return (np.ascontiguousarray(seen).reshape(-1, self.span * DEPTH) @ self.weights["filters"]).reshape(len(windows), -1, self.mask.shape[1])

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        logits = features @ self.weights["out"] + self.weights["bias"]
        logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return logits / logits.sum(axis=1, keepdims=True)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross-entropy over a batch."""
        values = self.responses(windows)
        at = values.argmax(axis=1)
        features = np.maximum(values.max(axis=1), 0)
        error = self.probabilities(features)
        error[np.arange(len(labels)), labels] -= 1
        error /= len(labels)
        back = (error @ self.weights["out"].T) * (features > 0)
        seen = windows[np.arange(len(windows))[:, None, None], at[:, :, None] + np.arange(self.span)]
        inputs = self.weights["embedding"][seen].reshape(len(windows), at.shape[1], -1)
        embedding = np.zeros_like(self.weights["embedding"])
        np.add.at(embedding, seen.reshape(-1), (back[:, :, None] * self.weights["filters"].T[None]).reshape(-1, DEPTH))
        filters = np.einsum("nfi,nf->if", inputs, back) * self.mask
        return {"embedding": embedding, "filters": filters, "out": features.T @ error, "bias": error.sum(axis=0)}

    def train(self, windows: np.ndarray, labels: np.ndarray, seed: int = 6) -> None:
        """Adam over shuffled batches."""
        random, step = np.random.default_rng(seed), 0
        mean = {name: np.zeros_like(w) for name, w in self.weights.items()}
        square = {name: np.zeros_like(w) for name, w in self.weights.items()}
        for _ in range(EPOCHS):
            order = random.permutation(len(windows))
            for first in range(0, len(order), BATCH):
                chosen = order[first : first + BATCH]
                step += 1
                for name, grad in self.gradients(windows[chosen], labels[chosen]).items():
                    mean[name] = 0.9 * mean[name] + 0.1 * grad
                    square[name] = 0.999 * square[name] + 0.001 * grad**2
                    change = mean[name] / (1 - 0.9**step) / (np.sqrt(square[name] / (1 - 0.999**step)) + 1e-8)
                    self.weights[name] -= (RATE * change).astype(np.float32)

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Mean probabilities per text over windows that cover all its bytes."""
        counts = np.maximum(1, -(-np.diff(offsets) // WINDOW))
        owners = np.repeat(np.arange(len(counts)), counts)
        place = np.arange(len(owners)) - np.repeat(np.cumsum(counts) - counts, counts)
        starts = offsets[:-1][owners] + place * WINDOW
        total = np.zeros((len(counts), len(self.languages)))
        for first in range(0, len(owners), 64):
            part = slice(first, first + 64)
            windows = cut_windows(data, starts[part], np.minimum(starts[part] + WINDOW, offsets[1:][owners[part]]))
            np.add.at(total, owners[part], self.probabilities(np.maximum(self.responses(windows).max(axis=1), 0)))
        return total / counts[:, None]


def cut_windows(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Bytes of each range, filled up with zeros to the window's length."""
    at = starts[:, None] + np.arange(WINDOW)
    inside = at < ends[:, None]
    if not len(data):
        return np.zeros(at.shape, np.uint8)
    return np.where(inside, data[np.minimum(at, len(data) - 1)], 0).astype(np.uint8)


def train_network(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> ByteNetwork | None:
    """Learns from up to ``SAMPLE_TEXTS`` whole texts per language, chosen by a hash of their id.

    The hashes alone tell which texts are in the sample, so no others move, and only the
    sample reaches the driver. Rows without text or language are skipped; without any,
    returns None."""
    usable = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}"))
    draw = F.xxhash64(F.coalesce(F.col(id_col).cast("string"), F.lit("")), F.lit("language"))
    drawn = usable.select(F.col(lang_col).alias("lang"), draw.alias("draw"), F.col(text_col).alias("text"))
    samples = defaultdict(list)
    lowest = top_n_per_group(drawn.select("lang", "draw"), ["lang"], [F.col("draw")], SAMPLE_TEXTS)
    limits = stored(lowest.groupBy("lang").agg(F.max("draw").alias("last")), "sample-limits")
    sampled = drawn.join(limits, "lang").where("draw <= last").drop("last")
    for row in top_n_per_group(sampled, ["lang"], [F.col("draw"), F.col("text")], SAMPLE_TEXTS).orderBy("lang", "draw", "text").collect():
        samples[row["lang"]].append(row["text"])
    languages = list(samples)
    windows, labels = [], []
    for number, language in enumerate(languages):
        for _, _, data, offsets in text_slices(pa.array(samples[language], pa.string())):
            for low, high in zip(offsets[:-1], offsets[1:]):
                starts = np.arange(low, high, WINDOW)
                windows.append(cut_windows(data, starts, np.minimum(starts + WINDOW, high)))
                labels.append(np.full(len(starts), number))
    if not languages:
        return None
    network = ByteNetwork(languages)
    network.train(np.concatenate(windows), np.concatenate(labels))
    return network


def predict_language(documents: DataFrame, network: ByteNetwork | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The most probable language of each whole text, one row per input row.

    Returns ``doc_id``, ``lang_pred`` and ``score`` (0 to 1, the mean probability over the
    text's windows). A null text, a text without a letter, and any text if there was
    nothing to learn from is ``und`` with score 0; ties go to the language first in the
    alphabet. Other columns are ignored."""
    shared = documents.sparkSession.sparkContext.broadcast(network)

    def predict(batches):
        model = shared.value
        for batch in batches:
            known = batch.column(2)
            names = np.full(batch.num_rows, UNKNOWN, object)
            scores = np.zeros(batch.num_rows)
            if model is not None:
                for first, last, data, offsets in text_slices(batch.column(1)):
                    found = model.scores(data, offsets)
                    best = found.argmax(axis=1)
                    names[first:last] = np.array(model.languages, object)[best]
                    scores[first:last] = np.clip(found.max(axis=1), 0, 1)
                unknown = ~known.to_numpy(zero_copy_only=False).astype(bool)
                names[unknown], scores[unknown] = UNKNOWN, 0
            yield pa.record_batch([batch.column(0), pa.array(names, pa.string()), pa.array(scores)], ["doc_id", "lang_pred", "score"])

    has_letter = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    source = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"), has_letter.alias("letters"))
    return source.mapInArrow(predict, "doc_id long, lang_pred string, score double")


def held_out(id_col: str = "doc_id"):
    """Whether a document is kept from training: a third of them, by checksum of the id."""
    return F.coalesce(F.crc32(F.encode(F.col(id_col).cast("string"), "UTF-8")) % 3 == 1, F.lit(False))


def identify_languages(documents: DataFrame) -> DataFrame:
    """Learns from the labelled documents that are not held out and predicts all of them."""
    network = train_network(documents.where(~held_out()))
    return predict_language(documents, network).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
