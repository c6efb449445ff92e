"""Conversation repair against a search over all edits.  All turns are made up for these tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest

from flightlab.llm import conversations
from flightlab.llm.conversations import repair_conversations, review_conversations

SPACE = " \t\n\x0b\x0c\r"
SCHEMA = "conv_id long, turn int, role string, text string"


def first_faults(rows):
    seen, faults = set(), []
    for _, role, text in rows:
        last = text.rstrip(SPACE)[-1:]
        faults.append("blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last not in ".!?" else "")
        seen.add((role, text))
    return faults


def cheapest_edits(rows, faults):
    """The least (cost, edits, turns) over every edit of each turn and up to two insertions around it."""
    best = None
    for edits in itertools.product("DKRS", repeat=len(rows)):
        for holes in itertools.product(range(3), repeat=len(rows) + 1):
            cost, audit, said = 3 * sum(holes), "", []
            for (_, role, text), fault, edit, hole in zip([*rows, (0, "", "")], [*faults, ""], [*edits, ""], holes):
                audit += "I" * hole + edit.replace("S", "R")
                said += [(None, "")] * hole
                if edit == "D":
                    cost += 4
                elif edit:
                    if fault in ("blank", "duplicate"):
                        break
                    cost += (fault == "truncated") * 3 + (edit != "K") * 3
                    said.append((role if edit == "K" else {"R": "user", "S": "assistant"}[edit], text))
            else:
                for first in "ua":
                    names, due = [], first
                    for role, text in said:
                        role = {"u": "user", "a": "assistant"}[due] if role is None else role
                        names.append((role, text))
                        due = {"s": "u", "u": "a", "a": "u"}.get(role[:1], "u")
                    if re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "-" for r, _ in names)):
                        found = (cost, audit, names)
                        best = min(best or found, found, key=lambda x: x[:2])
    return best


def expected(rows):
    rows = [(t, " " if r is None else r, " " if x is None else x) for t, r, x in rows]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    faults = first_faults(rows)
    cost, audit, said = cheapest_edits(rows, faults)
    turns = {t for t, _, _ in rows if t is not None}
    roles = [r[:1] for _, r, _ in rows]
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])), cost, audit,
            hashlib.sha256("\n".join(f"{r}:{t}" for r, t in said).encode()).hexdigest())


@pytest.fixture(scope="module")
def made_up():
    draw = random.Random(5)
    roles = ["system", "user", "assistant", "user", "assistant", "tool", "", None]
    texts = ["Yes.", "No!", "Why?", "Well. ", "cut off", "and so", "", " \n", None, "Fine.\r\n", "wide "]
    return [(c, draw.choice([i, i, i + 1, 2 * i, None]), draw.choice(roles), draw.choice(texts))
            for c in range(60) for i in range(draw.choice([1, 2, 3, 4]))] + [(None, 3, "user", "Alone.")]


def by_conversation(rows):
    found = {}
    for conversation, *row in rows:
        found.setdefault(conversation, []).append(tuple(row))
    return found


@pytest.mark.parametrize("spool", [4 << 20, 8])
def test_review_equals_search_over_all_edits(spark, made_up, monkeypatch, spool):
    monkeypatch.setattr(conversations, "SPOOL", spool)
    got = {r[0]: tuple(r)[1:] for r in review_conversations(spark.createDataFrame(made_up, SCHEMA)).collect()}
    assert got == {name: expected(rows) for name, rows in by_conversation(made_up).items()}


def test_conversation_reaches_over_many_batches(spark, monkeypatch):
    rows = [(1, i, ("user", "assistant")[i % 2], f"Line {i}.") for i in range(3001)] + [(2, 0, "user", "Hm"), (2, 1, "assistant", "Hm?")]
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    try:
        got = {r.conv_id: r for r in review_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
        repaired = repair_conversations(spark.createDataFrame(rows, SCHEMA)).where("conv_id = 1").orderBy("turn").collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
    assert (got[1].cost, got[1].audit, got[1].illegal) == (3, "K" * 3001 + "I", 0)
    assert (got[2].cost, got[2].audit) == (3, "KK")
    assert [r.turn for r in repaired] == list(range(3002)) and repaired[-1].role == "assistant" and repaired[-1].text == ""


def test_empty_table_and_clashing_columns(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert review_conversations(empty).count() == repair_conversations(empty).count() == 0
    rows = spark.createDataFrame([(1, 0, "user", "Hi.", 9, "x"), (1, 1, "assistant", "Yes.", 9, "x")], SCHEMA + ", fault int, name string")
    assert review_conversations(rows).first().audit == "KK"
