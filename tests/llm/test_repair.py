"""Conversation repair against an exhaustive search over all edits."""

from __future__ import annotations

import hashlib
import heapq
import random

import pytest

from aerolake.llm import repair
from tests.conftest import spark

__all__ = ["spark"]

SCHEMA = "conv_id long, turn int, role string, text string, position string, audit long"
NOTHING = hashlib.sha256(b"").hexdigest()
BLANKS = " \t\n\x0b\x0c\r"
FOLLOWS = {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}


def searched(rows):
    """The report of one conversation: edits are tried in order of cost, then of audit."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or " ", " " if r[2] is None else r[2]))
    rows = [(turn, role or " ", " " if text is None else text) for turn, role, text in rows]
    faults, seen = [], set()
    for _, role, text in rows:
        last = text.rstrip(BLANKS)[-1:]
        faults.append("blank" if not last else "duplicate" if (role, text) in seen else "" if last in ".!?" else "truncated")
        seen.add((role, text))
    heap = [(0, "", 0, "", "")]
    while True:
        cost, audit, done, last, lines = heapq.heappop(heap)
        if done == len(rows) and last in ("", "a"):
            break

        def say(more, edit, used, role, text):
            if (last, role[0]) in FOLLOWS:
                heapq.heappush(heap, (cost + more, audit + edit, done + used, role[0], lines + f"\n{role}:{text}"))

        for role in ("user", "assistant"):
            say(3, "I", 0, role, "")
        if done < len(rows):
            _, role, text = rows[done]
            heapq.heappush(heap, (cost + 4, audit + "D", done + 1, last, lines))
            if faults[done] not in ("blank", "duplicate"):
                more = 3 * (faults[done] == "truncated")
                say(more, "K", 1, role, text)
                for new in ("user", "assistant"):
                    say(3 + more, "R", 1, new, text)
    turns = [turn for turn, _, _ in rows if turn is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    illegal = sum(a[1][0] + b[1][0] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    digest = hashlib.sha256(lines[1:].encode()).hexdigest()
    return gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, digest


@pytest.mark.parametrize("block_rows", [2, 64])
def test_repairs_are_the_cheapest(spark, monkeypatch, block_rows):
    """Made-up conversations with every fault, null columns, tied turns and repeated rows."""
    monkeypatch.setattr(repair, "BLOCK_ROWS", block_rows)
    draw = random.Random(11)
    roles = ["system", "user", "user", "assistant", "assistant", "assistant", "tool", None, "User"]
    texts = ["Yes.", "No!", "Why? \n", "cut of", "", " \t", None, "é.", "Yes. ", "same.", "b" * 40 + "."]
    chats = {c: [(draw.choice([None, 0, 1, 2, 3, 9]), draw.choice(roles), draw.choice(texts)) for _ in range(draw.randint(1, 5))] for c in range(60)}
    chats[None] = [(0, "user", "one."), (1, "assistant", "two.")]
    rows = [(c, *row, "x", 5) for c, chat in chats.items() for row in chat]
    draw.shuffle(rows)
    messages, report = repair.repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(3))
    got = {r[0]: tuple(r[1:]) for r in report.collect()}
    assert got == {c: searched(chat) for c, chat in chats.items()}
    lines = {}
    for r in messages.orderBy("place").collect():
        lines.setdefault(r["conv_id"], []).append(f"{r['role']}:{r['text']}")
    assert {c: hashlib.sha256("\n".join(lines.get(c, [])).encode()).hexdigest() for c in chats} == {c: r[-1] for c, r in got.items()}


def test_long_conversation(spark):
    """A made-up conversation over several blocks: each third answer is missing."""
    rows = [(7, i, ("user", "assistant")[i % 2], f"line {i}.", None, None) for i in range(9_998) if i % 6 != 3]
    rows += [(8, 0, "user", "hello", None, None)]
    report = {r["conv_id"]: r for r in repair.repair_conversations(spark.createDataFrame(rows, SCHEMA))[1].collect()}
    missing = 9_998 - len(rows) + 1
    assert report[7]["cost"] == 3 * missing and report[7]["gaps"] == report[7]["illegal"] == missing
    assert report[8]["audit"] == "D"


def test_conversations_without_rows(spark):
    known = spark.createDataFrame([(1,), (2,), (1,)], "conv_id long")
    rows = spark.createDataFrame([(2, 0, "user", "a.", None, None), (2, 1, "assistant", "b.", None, None)], SCHEMA)
    got = {tuple(r) for r in repair.repair_report(rows, known).collect()}
    full = hashlib.sha256(b"user:a.\nassistant:b.").hexdigest()
    assert got == {(1, 0, 0, 0, 0, 0, 0, "", NOTHING), (2, 0, 0, 0, 0, 0, 0, "KK", full)}
    assert repair.repair_conversations(rows.limit(0))[1].collect() == []
