"""Byte-pair encoding that cuts a text where no token can reach across.

A vocabulary rules out most places a token could span: if two neighbouring bytes never
occur side by side inside any token, no merge joins them, and the text can be cut
there. White space gives the coarse cuts, byte pairs the fine ones inside a word. The
fragments are encoded one by one with the tokenizers library and their ids joined.
Since fragments repeat far more often than texts, each is encoded once per task and
then looked up.
"""

from __future__ import annotations

import json
import re
from array import array
from functools import lru_cache
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

#: Fragments kept for reuse by each process, about 200 bytes each, and the length in
#: characters up to which they are. As many from before are kept until these are complete.
KEPT_FRAGMENTS, KEPT_LENGTH = 75_000, 24
#: Bytes of token ids after which a block of rows is handed to Spark.
BLOCK_BYTES = 4 << 20

#: White space as the vocabularies define it: Python's, less four control characters.
_SPACE = r"[^\S\x1c-\x1f]"
_SPACED_RUN = re.compile(rf"{_SPACE}*[\S\x1c-\x1f]+|{_SPACE}+")
_SPACES_IN_A_ROW = re.compile(rf"{_SPACE}{{2}}")


class _Fragments(dict):
    """Ids of fragments that start with a given blank, encoded when first asked for.

    Once there are enough, a new collection starts, and takes over from the last one what
    is asked for again. So rare fragments go and frequent ones stay."""

    def __init__(self, bpe: FragmentEncoder, blank: str):
        super().__init__()
        self.older: dict[str, bytes] = {}
        self.bpe, self.blank, self.mark = bpe, blank, bpe.written(blank + "x")[:-1]

    def __missing__(self, word: str) -> bytes:
        stem = word[:-1]
        if word in self.older:
            ids = self.older[word]
        elif plain(word):
            ids = self.bpe.word(self.mark + self.bpe.written(word))
        elif word[-1:] in self.bpe.stops and plain(stem):
            ids = self[stem] + self.bpe.stops[word[-1]]
        else:
            ids = self.bpe.fragment(self.blank + word)
        if len(word) <= KEPT_LENGTH:
            if len(self) >= self.bpe.kept:
                self.older = dict(self)
                self.clear()
            self[word] = ids
        return ids


def plain(word: str) -> bool:
    """Letters of the first 256 code points only: one word to every pre-tokenizer."""
    return word.isalpha() and (word.isascii() or max(word) <= "\xff")


class FragmentEncoder:
    """Encodes like ``Tokenizer.encode(text, add_special_tokens=False).ids``.

    Made for BPE tokenizers whose words never hold white space but at their start.
    With ``plain_specials`` the strings of special tokens in a text are ordinary text.
    ``kept`` fragments are remembered; more of them take memory and save time."""

    def __init__(self, path: str, plain_specials: bool = False, kept: int = KEPT_FRAGMENTS):
        self.kept = kept
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.encode_special_tokens = plain_specials
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        suffix = model.get("end_of_word_suffix") or ""
        self.vocab_size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self.final = self.tokenizer.model
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.inner = models.BPE(model["vocab"], merges) if suffix else self.final
        #: Neighbouring bytes (as the vocabulary writes them) that occur inside some token.
        self.joined = {
            pair for token in model["vocab"] for t in [token.removesuffix(suffix) if suffix else token] for pair in map("".join, zip(t, t[1:]))
        }
        self.specials = [] if plain_specials else [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.tokens = [self.tokenizer.id_to_token(i) or "" for i in range(self.vocab_size)]
        self.normalizer, self.splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        self.folds = self.normalizer is not None and self.normalizer.normalize_str("A") == "a"
        self.letters = {code: self.splitter.pre_tokenize_str(chr(code))[0][0] for code in range(0x80, 0x100) if chr(code).isalpha()}
        self.stops = {mark: self.fragment(mark) for mark in ".,"}
        self.line_break = self.fragment("\n")
        self.starts = _Fragments(self, "")
        self.after_space = _Fragments(self, " ")

    def written(self, word: str) -> str:
        """A plain word, perhaps after a blank, as the vocabulary writes it."""
        if not plain(word):
            return "".join(part for part, _ in self.splitter.pre_tokenize_str(word))
        word = word.lower() if self.folds else word
        return word if word.isascii() else word.translate(self.letters)

    def word(self, word: str) -> bytes:
        """Ids of one word, cut at every byte pair that no token holds."""
        if self.joined.issuperset(map(add, word, word[1:])):
            return array("I", [t.id for t in self.final.tokenize(word)]).tobytes()
        ids, start = [], 0
        for at in range(1, len(word)):
            if word[at - 1 : at + 1] not in self.joined:
                ids += [t.id for t in self.inner.tokenize(word[start:at])]
                start = at
        ids += [t.id for t in self.final.tokenize(word[start:])]
        return array("I", ids).tobytes()

    def fragment(self, fragment: str) -> bytes:
        """Ids of any fragment of a text, by the tokenizer's own steps."""
        if any(special in fragment for special in self.specials):
            return array("I", self.tokenizer.encode(fragment, add_special_tokens=False).ids).tobytes()
        if self.normalizer is not None:
            fragment = self.normalizer.normalize_str(fragment)
        return b"".join(self.word(word) for word, _ in self.splitter.pre_tokenize_str(fragment))

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        if _SPACES_IN_A_ROW.search(text):
            return b"".join(map(self.starts.__getitem__, _SPACED_RUN.findall(text)))
        parts = []
        for number, line in enumerate(text.split("\n")):
            words = line.split(" ")
            if number:
                parts.append(self.line_break)
            parts.append(self.starts[words[0]])
            parts.extend(map(self.after_space.__getitem__, words[1:]))
        return b"".join(parts)

    def decode(self, ids: bytes) -> str:
        """What ``Tokenizer.decode(ids, skip_special_tokens=False)`` gives."""
        numbers = np.frombuffer(ids, "<u4").tolist()
        if self.tokenizer.decoder is None:
            return " ".join(map(self.tokens.__getitem__, numbers))
        return self.tokenizer.decode(numbers, skip_special_tokens=False)


@lru_cache(maxsize=2)
def encoder(path: str, plain_specials: bool = False, kept: int = KEPT_FRAGMENTS) -> FragmentEncoder:
    """The encoder of a vocabulary file, made once per Python process."""
    return FragmentEncoder(path, plain_specials, kept)


def encode_texts(documents: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids and the text decoded from them, one row per input row.

    Returns ``doc_id``, ``n_tokens``, ``ids`` (little-endian unsigned 32-bit integers) and
    ``decoded``. A null text is an empty one and has no tokens; ids may be null or repeat;
    an empty table gives no rows; other columns are ignored. ``tokenizer_path`` must be
    readable at the same place on every executor."""

    def encoded(batches):
        bpe = encoder(tokenizer_path)
        for batch in batches:
            held, size, first = [], 0, 0
            for row, text in enumerate(batch.column(1)):
                ids = bpe.encode(text.as_py() or "")
                held.append((len(ids) // 4, ids, bpe.decode(ids)))
                size += 4 * len(ids)
                if size > BLOCK_BYTES or row + 1 == batch.num_rows:
                    columns = [pa.array(c, t) for c, t in zip(zip(*held), (pa.int64(), pa.binary(), pa.string()))]
                    yield pa.record_batch([batch.column(0).slice(first, len(held)), *columns], ["doc_id", "n_tokens", "ids", "decoded"])
                    held, size, first = [], 0, row + 1

    return documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        encoded, "doc_id long, n_tokens long, ids binary, decoded string"
    )


def encoding_digests(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, for each document."""
    return encode_texts(documents, tokenizer_path).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256")
    )
