"""Corpus operators on small made-up tables and on the odd documents."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from aerolake.llm import bpe, contamination, exact_dedup, language, near_dedup, personal_data, token_counts, token_files, tool_chats
from aerolake.llm.words import exact_words, folded_words, text_slices
from tests.conftest import data_dir, spark

__all__ = ["spark"]

# Made-up texts with the cases that trip tokenisers and parsers.
ODD_TEXTS = [None, "", " ", "  a  b\n\n c ", "x  \nB", "!\x1c!a\x1cb", "<|endoftext|> hi<|endoftext|>", "É́ İstanbul ΣΑΣ", "a" * 50_000,
             "it's we'll  ok\t\tx", "日本語 テスト。🙂🙂", "\n\nab \n", "é café 1234 x²", " a \u0085b", "\x00 a", "ab\r\n cd", "the end. " * 5000,
             "ends so\n\u00a0", "a\n\u00a0\tb \u00a0c\t \u2003d", "\t\t x\u00a0\u00a0y\n\t"]


def table(spark, texts):
    """Texts with ids from 0, and further columns whose names the operators use inside."""
    rows = [(i, t, "x", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, keep_id string, spans long").repartition(3)


def words(draw, n):
    return [draw.choice(["ba", "ko", "ti", "su", "re"]) + str(draw.randint(0, 300)) for _ in range(n)]


def shingles(text):
    data = next(text_slices(pa.array([text])))
    return set(folded_words(*data[2:]).shingles(5)[0].tolist())


def test_word_ranges_do_not_cross_texts():
    _, _, data, offsets = next(text_slices(pa.array(["a b", None, "c", "", "c d\te"])))
    found = exact_words(data, offsets)
    assert found.counts.tolist() == [2, 0, 1, 0, 3]
    assert found.hashes[2] == found.hashes[3] and len(set(found.hashes.tolist())) == 5


@pytest.mark.parametrize("table_bytes", [1, 2000, 1 << 26])
def test_exact_duplicates(spark, table_bytes):
    draw = random.Random(1)
    texts = ODD_TEXTS + ["Same Text", "same text", "É", "é"] * 20 + [" ".join(words(draw, 3)) for _ in range(200)]
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        groups[(text or "").encode().lower()].append(i)
    got = exact_dedup.exact_duplicates(table(spark, texts), table_bytes=table_bytes).collect()
    want = {(i, max(g), len(g), i == max(g), hashlib.sha256(t).hexdigest()) for t, g in groups.items() for i in g}
    assert {tuple(r) for r in got} == want and len(got) == len(texts)


def test_near_duplicates(spark):
    draw = random.Random(2)
    base = [words(draw, n) for n in (60, 200, 2000)]
    texts = list(ODD_TEXTS[:3])
    for text in base:
        for _ in range(6):
            copy = list(text)
            copy[draw.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    texts += [" ".join(words(draw, 100)) for _ in range(40)] + ["three short words"] * 3
    sets = [shingles(t or "") for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    got = {r["doc_id"]: r for r in near_dedup.near_duplicates(table(spark, texts)).collect()}
    assert {i: r["class_id"] for i, r in got.items()} == dict(enumerate(group))
    assert {i: r["group_size"] for i, r in got.items()} == {i: Counter(group)[g] for i, g in enumerate(group)}


@pytest.mark.parametrize("size, changes", [(200, 3), (60, 1)])
def test_edited_copies_meet_in_their_original(spark, size, changes):
    draw = random.Random(3)
    original = words(draw, size)
    texts = []
    for copy in range(50):
        edited = list(original)
        for at in draw.sample(range(5, size - 5), changes):
            edited[at] = f"changed{copy}"
        texts.append(" ".join(edited))
    got = near_dedup.near_duplicates(table(spark, [*texts, " ".join(original)])).collect()
    assert {(r["class_id"], r["group_size"]) for r in got} == {(0, 51)}


def test_rows_with_one_id_or_none(spark):
    # The text that counts for id 1 is the same whatever the order of its rows.
    draw = random.Random(7)
    texts = [" ".join(words(draw, 80)) for _ in range(3)]
    rows = [(1, texts[0]), (1, texts[1]), (2, texts[0]), (3, texts[1]), (4, texts[2]), (5, texts[2] + " more"), (None, texts[0]), (None, None)]
    found = []
    for order in (rows, rows[::-1]):
        got = near_dedup.near_duplicates(spark.createDataFrame(order, "doc_id long, text string").repartition(2)).collect()
        found.append(sorted(tuple(r) for r in got if r["doc_id"] is not None))
        assert [tuple(r) for r in got if r["doc_id"] is None] == [(None, None, 1, True)] * 2
    classes = {r[0]: r[1] for r in found[0]}
    assert found[0] == found[1] and (classes[2], classes[3]) in ((1, 3), (2, 1)) and classes[5] == 4


def test_a_repeated_line_does_not_hide_a_copy(spark):
    draw = random.Random(6)
    texts = []
    for _ in range(20):
        text, line = words(draw, 104), words(draw, 16)
        texts += [" ".join(text), " ".join(text + line * 1000)]
    assert all(len(shingles(a) & shingles(b)) >= 0.8 * len(shingles(a) | shingles(b)) for a, b in zip(texts[::2], texts[1::2]))
    got = near_dedup.near_duplicates(table(spark, texts)).collect()
    assert {r["doc_id"]: r["class_id"] for r in got} == {i: i - i % 2 for i in range(len(texts))}


def test_similar_pairs_of_a_mixed_bucket_are_all_found(spark):
    # Pairs that share most of their text with all others, so that no document is similar to many.
    draw = random.Random(5)
    passage = words(draw, 150)
    texts = []
    for _ in range(30):
        own = words(draw, 60)
        texts += [" ".join(passage + own), " ".join(passage + own[:50] + words(draw, 10))]
    got = near_dedup.near_duplicates(table(spark, texts)).collect()
    assert {r["doc_id"]: r["class_id"] for r in got} == {i: i - i % 2 for i in range(len(texts))}


def test_benchmark_matches(spark):
    draw = random.Random(4)
    items = [" ".join(words(draw, n)) for n in (5, 8, 15, 40, 59, 200)] + ["", None, "two words"]
    texts = [" ".join(words(draw, draw.randint(0, 900)) + ((items[i % 9] or "").upper().split() if i % 2 else []) + words(draw, 50)) for i in range(80)]
    texts += ODD_TEXTS + ["Two, words!"]
    source = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]) for r in contamination.benchmark_matches(table(spark, texts), source).collect()}
    item_sets, sets = [shingles(t or "") for t in items], [shingles(t or "") for t in texts]
    want = {(d, i) for i, s in enumerate(item_sets) for d, t in enumerate(sets) if s and len(s & t) >= 0.8 * len(s)}
    assert got == want and len(want) > 20
    assert contamination.benchmark_matches(table(spark, texts), source.limit(0)).count() == 0


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoding_equals_the_library(spark, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    documents = spark.read.parquet(f"{data_dir('odd')}/documents.parquet").select("text").limit(300).collect()
    texts = ODD_TEXTS + [r["text"] for r in documents]
    plain = Tokenizer.from_file(path)
    for row in bpe.encode_texts(table(spark, texts), path).collect():
        want = plain.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids
        assert np.frombuffer(row["ids"], "<u4").tolist() == want and row["n_tokens"] == len(want)
        assert row["decoded"] == plain.decode(want, skip_special_tokens=False)


def test_token_files_round_trip_and_lengths(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder, plain = str(tmp_path / "ordered"), Tokenizer.from_file(path)
    documents = table(spark, ODD_TEXTS)
    token_files.write_token_files(documents.unionByName(spark.createDataFrame([(None, "no id", "x", None)], documents.schema)), folder, path, 0)
    start = 0
    first = token_files.read_token_files(spark, folder).orderBy("start").first()
    assert first["doc_id"] is None and first["start"] == 0
    start = first["n_tokens"]
    for row in token_files.read_token_files(spark, folder).where("doc_id >= 0").orderBy("doc_id").collect():
        want = [*plain.encode(ODD_TEXTS[row["doc_id"]] or "", add_special_tokens=False).ids, 0]
        assert (row["start"], row["n_tokens"]) == (start, len(want))
        assert np.frombuffer(row["ids"], "<u4").tolist() == want
        start += len(want)
    flat = tmp_path / "flat"
    flat.mkdir()
    ids = np.array([9, 1, 1, 9, 5, 5, 5, 5, 5, 9, 9, 7], "<u2")
    ids.tofile(flat / "a.bin")
    for block in (2, 6, 1000):
        got = token_counts.document_lengths(spark, str(flat), 9, block_bytes=block).orderBy("document").collect()
        assert [(r["start"], r["n_tokens"], r["closed"]) for r in got] == [(0, 0, True), (1, 2, True), (4, 5, True), (10, 0, True), (11, 1, False)]


def test_language_of_held_out_documents(spark):
    documents = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet").unionByName(
        spark.createDataFrame([(-1, None, None, None, 0), (-2, "12 34!", "en", None, 6)], "doc_id long, text string, lang string, source string, n_chars long"))
    found = language.identify_languages(documents).join(documents.select("doc_id", "lang", "text"), "doc_id").collect()
    assert {r["lang_pred"] for r in found if r["doc_id"] < 0} == {"und"}
    judged = [r["lang"] == r["lang_pred"] for r in found if r["held_out"] and r["lang"] and r["lang_pred"] != "und"]
    assert len(judged) > 200 and np.mean(judged) > 0.95
    assert language.predict_language(documents, None).where("lang_pred != 'und'").count() == 0


def test_personal_data():
    # Made-up addresses and numbers; the card and account numbers only pass their checksums.
    text = "é mail a.b@c.example.org, host 10.0.0.255 not 10.0.0.256, card 4111 1111 1111 1111 not 4111 1111 1111 1112, +1 (207) 555-0100, IBAN GB82 WEST 1234 5698 7654 32, phone 207 555 0199"
    found = [(kind, text[start:end]) for start, end, kind, _ in personal_data.find_spans(text)]
    assert found == [("email", "a.b@c.example.org"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (207) 555-0100"),
                     ("iban", "GB82 WEST 1234 5698 7654 32"), ("local_phone", "207 555 0199")]
    assert personal_data.find_spans("a" * 200_000 + "@" + "1" * 200_000) == []
    address = f"1.2.3.{'0' * 5000}7"
    assert [s[:3] for s in personal_data.find_spans(address) if s[2] == "ip"] == [(0, len(address), "ip")]


def plain_spans(text):
    """Personal data by plain patterns, each match judged by itself."""
    kinds = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    for kind, pattern in kinds.items():
        for m in re.finditer(pattern, text):
            digits = [int(c) for c in m[0] if c.isdigit()]
            doubled = sum(digits[-1::-2]) + sum(sum(divmod(2 * d, 10)) for d in digits[-2::-2])
            if {"email": True, "ip": all(int(p) < 256 for p in m[0].split(".")[:4]) if kind == "ip" else True,
                "card": 12 <= len(digits) <= 19 and doubled % 10 == 0, "phone": 9 <= len(digits) <= 15}[kind]:
                yield m.start(), m.end(), kind


def test_personal_data_equals_plain_patterns():
    # Random strings of the characters that addresses and numbers are made of.
    draw = random.Random(8)
    pieces = ["0", "1", "4", "25", "99", ".", ".", "-", " ", "+", "(", ")", "@", "a", "B.", "4111 1111 1111 1111", "10.0.0.1", "é", "\n"]
    for _ in range(20_000):
        text = "".join(draw.choices(pieces, k=draw.randint(0, 25)))
        found = {s[:3] for s in personal_data.find_spans(text) if s[2] in personal_data.BASE_KINDS}
        assert found == set(plain_spans(text)), text


@pytest.mark.parametrize("behind", ["", " BIC COBADEFFXXX", " EUR", " 1200 EUR", " GB82 WEST 1234 5698 7654 32"])
def test_account_numbers_end_before_the_next_word(behind):
    # Made-up account numbers that only pass their checksum; no length is known for the country ZZ.
    other = "ZZ" + next(f"{n:02}" for n in range(2, 99) if personal_data.mod_97(f"ZZ{n:02}00001111222233")) + " 0000 1111 2222 33"
    for account in ("DE89 3704 0044 0532 0130 00", "DE89370400440532013000", other):
        text = f"AB12 {account}{behind}"
        found = [text[start:end] for start, end, kind, _ in personal_data.find_spans(text) if kind == "iban"]
        assert found == [account] + [behind.strip()] * behind.startswith(" GB")


def test_tool_chats(spark):
    # A made-up conversation whose calls build on each other, with one of each fault.
    schema = "conv_id string, turn long, role string, text string, call_id string, parent_id string, tool string, arguments string"
    rows = [("c", 0, "user", "hi", None, None, None, None),
            ("c", 1, "assistant", None, "b", "a", "add", '{"y": 2, "x": 1}'), ("c", 1, "assistant", None, "a", None, "add", '{"x": "1"}'),
            ("c", 2, "tool", "3", "b", None, None, None), ("c", 2, "tool", "1", "a", None, None, None), ("c", 2, "tool", "1", "a", None, None, None),
            ("c", 3, "assistant", None, "p", "q", "none", "{}"), ("c", 3, "assistant", None, "q", "p", "add", "[1]"), ("c", 4, "tool", "?", "z", None, None, None)]
    tools = spark.createDataFrame([("add", "x", "integer", True), ("add", "y", "integer", True)], "tool string, parameter string, type string, required boolean")
    got = tool_chats.format_tool_chats(spark.createDataFrame(rows, schema), tools).collect()
    found = {(r["role"], r["call_id"]): (r["depth"], r["problems"]) for r in got}
    assert len(got) == len({r["step"] for r in got}) == 8
    assert [(r["role"], r["call_id"]) for r in sorted(got, key=lambda r: r["step"])][:5] == [
        ("user", None), ("assistant", "a"), ("tool", "a"), ("assistant", "b"), ("tool", "b")]
    assert found[("assistant", "a")] == (0, ["missing y", "wrong type x"]) and found[("tool", "a")] == (0, [])
    assert found[("assistant", "b")] == (1, []) and found[("tool", "b")] == (1, [])
    assert found[("assistant", "p")] == (None, ["unknown tool", "no result", "builds on itself"])
    assert found[("assistant", "q")][1][0] == "arguments are no JSON object" and found[("tool", "z")][1] == ["no call"]


def chain_length(parents, call, seen=()):
    """Calls in the longest chain above one call, or None if it runs in a circle."""
    if call in seen:
        return None
    above = [chain_length(parents, p, (*seen, call)) for p in parents[call] if p in parents]
    return None if None in above else max((1 + n for n in above), default=0)


def test_calls_follow_all_their_parents(spark):
    """Random made-up calls, logged once per parent and in any turn, against a plain search."""
    draw = random.Random(5)
    schema = "conv_id string, turn long, role string, text string, call_id string, parent_id string, tool string, arguments string, depth string"
    rows, parents = [], {}
    for conv in "abcdefgh":
        own = parents[conv] = {str(i): {str(draw.randrange(i + (draw.random() < 0.02) * 9)) for _ in range(draw.randint(1, 3))} if i else set() for i in range(14)}
        for call, above in own.items():
            turn = draw.randrange(9)
            rows += [(conv, turn, "assistant", None, call, p, "now", "{}", "extra") for p in above or [None]]
            rows += [(conv, draw.randrange(9), "tool", "ok", call, None, None, None, "extra"), (conv, turn, "user", "go " + call, None, None, None, None, "extra")]
    tools = spark.createDataFrame([("now", None, None, None)], "tool string, parameter string, type string, required boolean")
    got = tool_chats.format_tool_chats(spark.createDataFrame(rows, schema), tools).collect()
    assert len(got) == len({r["step"] for r in got}) == len(set(rows))
    circles = 0
    for conv, own in parents.items():
        mine = sorted((r for r in got if r["conv_id"] == conv), key=lambda r: r["step"])
        assert [r["turn"] for r in mine] == sorted(r["turn"] for r in mine)
        calls, results = ({r["call_id"]: at for at, r in enumerate(mine) if r["role"] == role} for role in ("assistant", "tool"))
        for row in mine:
            if row["role"] == "assistant":
                assert row["depth"] == chain_length(own, row["call_id"])
        for call, above in own.items():
            if chain_length(own, call) is None:
                circles += 1
            else:
                assert results[call] > calls[call] > max([results[p] for p in above if p in own], default=-1)
    assert 0 < circles < 60


def test_no_tool_chats(spark):
    schema = "conv_id string, turn long, role string, text string, call_id string, parent_id string, tool string, arguments string"
    tools = spark.createDataFrame([], "tool string, parameter string, type string, required boolean")
    assert tool_chats.format_tool_chats(spark.createDataFrame([], schema), tools).count() == 0


def test_calls_without_a_conversation_stay(spark):
    # A made-up call and its result whose conversation is not known.
    schema = "conv_id string, turn long, role string, text string, call_id string, parent_id string, tool string, arguments string"
    rows = [(None, 1, "assistant", None, "a", None, "now", "{}"), (None, 2, "tool", "3", "a", None, None, None)]
    tools = spark.createDataFrame([("now", None, None, None)], "tool string, parameter string, type string, required boolean")
    got = tool_chats.format_tool_chats(spark.createDataFrame(rows, schema), tools).collect()
    assert {(r["role"], *r["problems"]) for r in got} == {("assistant", "no result", "no conversation"), ("tool", "no call")}


def test_calls_follow_parents_of_a_later_turn(spark):
    # A made-up chain of calls, logged in reverse.
    schema = "conv_id string, turn long, role string, text string, call_id string, parent_id string, tool string, arguments string"
    rows = [("c", 9 - i, "assistant", None, str(i), str(i - 1), "now", "{}") for i in range(6)] + [("c", 1, "tool", "ok", str(i), None, None, None) for i in range(6)]
    tools = spark.createDataFrame([("now", None, None, None)], "tool string, parameter string, type string, required boolean")
    got = tool_chats.format_tool_chats(spark.createDataFrame(rows, schema), tools).orderBy("turn", "step").collect()
    assert [(r["role"], r["call_id"]) for r in got] == [(role, str(i)) for i in range(6) for role in ("assistant", "tool")]


def plain_pipeline(documents, items):
    """Ids that the pipeline's rules leave, found by comparing every document with every other."""
    texts = {i: t for i, t in documents if t and any(c.isalpha() for c in t)}
    last = {}
    for i in sorted(texts):
        last[texts[i].encode().lower()] = i
    sets = {i: shingles(texts[i]) for i in sorted(last.values())}
    group = {i: i for i in sets}
    for a, one in sets.items():
        for b, other in sets.items():
            if a < b and group[a] != group[b] and one and len(one & other) >= 0.8 * len(one | other):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    items = [s for s in (shingles(t or "") for t in items) if s]
    return {i for i in set(group.values()) if not any(len(s & sets[i]) >= 0.8 * len(s) for s in items)}


def test_pipeline_leaves_what_its_rules_say(spark):
    documents = spark.read.parquet(f"{data_dir('odd')}/documents.parquet").select("doc_id", "text").collect()
    items = spark.read.parquet(f"{data_dir('odd')}/benchmark.parquet").select("text").collect()
    left = corpus_pipeline.run(spark, data_dir("odd")).collect()
    want = plain_pipeline(documents, [r["text"] for r in items])
    assert sorted(r["doc_id"] for r in left) == sorted(want) and 0 < len(want) < len(documents)
    texts = dict(documents)
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for row in left[:50]:
        assert np.frombuffer(row["ids"], "<u4").tolist() == plain.encode(texts[row["doc_id"]], add_special_tokens=False).ids


@pytest.mark.parametrize("id_bytes", [2, 4])
def test_lengths_in_random_token_files(spark, tmp_path, id_bytes):
    draw, want = np.random.default_rng(id_bytes), []
    for name, share in (("a", 2), ("b", 9), ("c", 200), ("none", 10**6)):
        ids = draw.integers(0, share, draw.integers(1, 400)).astype(f"<u{id_bytes}") + (name == "none")
        ids.tofile(tmp_path / f"{name}.bin")
        found, start = [], 0
        for at, value in enumerate(ids.tolist()):
            if value == 0:
                found.append((f"{name}.bin", len(found), start, at - start, True))
                start = at + 1
        want += found + [(f"{name}.bin", len(found), start, len(ids) - start, False)] * (start < len(ids))
    (tmp_path / "empty.bin").touch()
    for block in (4, 60, 1000):
        got = token_counts.document_lengths(spark, str(tmp_path), 0, id_bytes, block_bytes=block).collect()
        assert sorted((os.path.basename(r["file"]), r["document"], r["start"], r["n_tokens"], r["closed"]) for r in got) == sorted(want)


def test_documents_without_labels_stay(spark):
    docs = table(spark, ["some text", None, "", "12 34!", "日本語"]).withColumn("lang", F.lit(None).cast("string"))
    assert {r["doc_id"] for r in corpus_pipeline.with_known_language(spark, docs, "").collect()} == {0, 4}


def test_rows_that_share_an_id_leave_one_of_each_text(spark):
    rows = [(1, "a b"), (1, "A b"), (1, "other"), (2, "c"), (3, "c"), (3, "É"), (None, "d"), (None, "d"), (4, None)]
    left = corpus_pipeline.without_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted((r["doc_id"] or 0, (r["text"] or "").lower()) for r in left) == [(0, "d"), (1, "a b"), (1, "other"), (3, "c"), (3, "é"), (4, "")]


def test_empty_tables(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    none = table(spark, ["x"]).limit(0)
    token_files.write_token_files(none, str(tmp_path / "none"), path, 0)
    results = [exact_dedup.exact_duplicates(none), near_dedup.near_duplicates(none), bpe.encode_texts(none, path),
               personal_data.personal_data_summary(none), token_files.read_token_files(spark, str(tmp_path / "none")),
               language.identify_languages(none.withColumn("lang", F.lit("en")))]
    assert [r.count() for r in results] == [0] * len(results)
