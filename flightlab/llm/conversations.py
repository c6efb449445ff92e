"""Repair of conversations whose turns are missing, repeated, cut short or out of turn.

A sound conversation is empty, or an optional system turn followed by pairs of a user and an assistant turn.  Each
conversation is streamed once in the order of its turns, while the cheapest edits that lead to each of four states are
kept; how each state was reached is noted in four bytes a turn, which go to disk for very long conversations.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator
from functools import lru_cache
from tempfile import SpooledTemporaryFile

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RELABEL, DELETE, INSERT, CUT_SHORT = 3, 4, 3, 3
#: Bytes of a conversation that are held in memory.
SPOOL = 4 << 20

_SPACE = " \t\n\x0b\x0c\r"
#: States: nothing yet, after the system turn, after a user turn, after an assistant turn; and the role that comes next.
_NOTHING, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = (_USER, _USER, _ASSISTANT, _USER)
_ROLE = {_USER: "user", _ASSISTANT: "assistant"}
_NEVER = 1 << 30
_EDITS = "DKR"


@lru_cache(maxsize=1 << 16)
def _step(costs: tuple[int, ...], order: tuple[int, ...], initial: str, fault: str) -> tuple[tuple[int, ...], tuple[int, ...], bytes]:
    """The cheapest way into each state through one more turn: costs, the order of the edits so far as text, and how each
    was reached (state before, insertions, edit).  After a turn no edits are the beginning of others, so their order
    holds whatever follows."""
    best: list = [(_NEVER, 4, "")] * 4
    notes = bytearray(4)
    for before in range(4):
        state = before
        for inserted in range(3):
            options = [("D", state, DELETE)]
            if fault not in ("blank", "duplicate"):
                more = CUT_SHORT if fault == "truncated" else 0
                options.append(("R", _NEXT[state], RELABEL + more))
                if initial == "s" and state == _NOTHING:
                    options.append(("K", _SYSTEM, more))
                elif initial and initial in "ua" and "ua".index(initial) + _USER == _NEXT[state]:
                    options.append(("K", _NEXT[state], more))
            for edit, after, cost in options:
                found = (costs[before] + INSERT * inserted + cost, order[before], "I" * inserted + edit)
                if costs[before] < _NEVER and found < best[after]:
                    best[after] = found
                    notes[after] = before | inserted << 2 | _EDITS.index(edit) << 4
            state = _NEXT[state]
    ranks = sorted(range(4), key=lambda s: best[s][1:])
    return tuple(min(x[0], _NEVER) for x in best), tuple(ranks.index(s) for s in range(4)), bytes(notes)


class _Conversation:
    """The turns of one conversation, taken in order, and what is wrong with them."""

    def __init__(self, name: str | None) -> None:
        self.name, self.base, self.costs, self.order = name, 0, (0, _NEVER, _NEVER, _NEVER), (0, 1, 2, 3)
        self.counts = dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0)
        self.turns, self.first, self.last, self.rows, self.initial = 0, None, None, 0, None
        self.notes, self.said = SpooledTemporaryFile(SPOOL), SpooledTemporaryFile(SPOOL)

    def add(self, turn: int, dated: bool, role: str, text: str, fault: str) -> None:
        if dated and turn != self.last:
            self.first, self.last, self.turns = turn if self.first is None else self.first, turn, self.turns + 1
        if fault:
            self.counts[fault] += 1
        initial = role[:1]
        if self.initial is not None and self.initial + initial not in ("su", "ua", "au"):
            self.counts["illegal"] += 1
        self.initial, self.rows = initial, self.rows + 1
        costs, self.order, notes = _step(self.costs, self.order, initial, fault)
        least = min(costs)
        self.base, self.costs = self.base + least, tuple(c - least if c < _NEVER else c for c in costs)
        self.notes.write(notes)
        pickle.dump((role, text), self.said)

    def repaired(self) -> Iterator[tuple[str, str | None, str | None]]:
        """Edit, role and text of each turn of the repaired conversation; a deleted turn has neither."""
        ends = [(self.costs[s] + INSERT * n, self.order[s], "I" * n, s) for s, n in
                ((_NOTHING, 0), (_ASSISTANT, 0), (_USER, 1), (_SYSTEM, 2)) if self.costs[s] < _NEVER]
        cost, _, added, state = min(ends)
        self.cost = self.base + cost
        edits = SpooledTemporaryFile(SPOOL)
        for end in range(self.rows, 0, -SPOOL // 4):
            start = max(0, end - SPOOL // 4)
            self.notes.seek(4 * start)
            notes = bytearray(self.notes.read(4 * (end - start)))
            chosen = bytearray(end - start)
            for i in range(end - start - 1, -1, -1):
                chosen[i] = notes[4 * i + state]
                state = chosen[i] & 3
            edits.seek(start)
            edits.write(chosen)
        edits.seek(0)
        self.said.seek(0)
        state = _NOTHING
        for _ in range(self.rows):
            note = edits.read(1)[0]
            for _ in range(note >> 2 & 3):
                state = _NEXT[state]
                yield "I", _ROLE[state], ""
            role, text = pickle.load(self.said)
            edit = _EDITS[note >> 4]
            if edit == "D":
                yield "D", None, None
                continue
            state = _SYSTEM if edit == "K" and role[:1] == "s" else _NEXT[state]
            yield edit, role if edit == "K" else _ROLE[state], text
        for _ in added:
            state = _NEXT[state]
            yield "I", _ROLE[state], ""
        for file in (self.notes, self.said, edits):
            file.close()


def _faulty(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """The turns of each conversation together and in order, each with its first fault.  A null role or text is a space."""
    value = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(" "))
    rows = turns.select(F.col(conversation).cast("string").alias("name"), F.coalesce(F.col(turn).cast("long"), F.lit(0)).alias("turn"),
                        F.col(turn).isNotNull().alias("dated"), value(role).alias("role"), value(text).alias("text"))
    order = ["dated", "turn", "role", "text"]
    said = F.rtrim("text", F.lit(_SPACE))
    seen = F.row_number().over(Window.partitionBy("name", "role", "text").orderBy("dated", "turn"))
    fault = (F.when(said == "", "blank").when(seen > 1, "duplicate")
             .when(~F.substring(said, -1, 1).isin(".", "!", "?"), "truncated").otherwise(""))
    return rows.repartition("name").withColumn("fault", fault).sortWithinPartitions("name", *order)


def _stream(frames: Iterator[pd.DataFrame]) -> Iterator[_Conversation]:
    """Each conversation once its last turn is there; one may reach over any number of frames."""
    current = None
    for frame in frames:
        for name, *turn in zip(*(frame[c].tolist() for c in ("name", "turn", "dated", "role", "text", "fault"))):
            if current is None or current.name != name:
                if current:
                    yield current
                current = _Conversation(name)
            current.add(*turn)
    if current:
        yield current


def review_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> DataFrame:
    """One row per conversation: what is wrong with it, and what its cheapest repair does.

    ``gaps`` counts the turn numbers missing between the first and the last; ``blank``, ``duplicate`` (role and text came
    before) and ``truncated`` (the last character that is no white space does not end a sentence) count turns by their
    first fault; ``illegal`` counts neighbours whose roles do not follow each other.  ``cost`` and ``audit`` tell the
    cheapest edits, in order: K keeps a turn, R gives it the role due (3), D deletes it (4, required if blank or
    duplicate), I inserts an empty turn (3); a truncated turn that stays adds 3.  Of equally cheap edits those first in
    the alphabet are taken.  ``repaired_sha256`` is a digest of the repaired turns as lines of role, colon and text.

    Turns without a number come first; turns of one number are ordered by role and text.  A null role or text counts as
    a space, and turns without a conversation form one.
    """
    def review(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = []
        for x in _stream(frames):
            digest, audit, first = hashlib.sha256(), [], True
            for edit, who, said in x.repaired():
                audit.append(edit)
                if who is not None:
                    digest.update(f"{'' if first else chr(10)}{who}:{said}".encode())
                    first = False
            gaps = x.last - x.first + 1 - x.turns if x.turns else 0
            found.append((x.name, gaps, *x.counts.values(), x.cost, "".join(audit), digest.hexdigest()))
            if len(found) == 1000:
                yield pd.DataFrame(found, columns=columns)
                found = []
        yield pd.DataFrame(found, columns=columns)

    columns = ["name", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    schema = "name string, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
    return _named(_faulty(turns, conversation, turn, role, text).mapInPandas(review, schema), turns, conversation)


def repair_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> DataFrame:
    """The turns of the repaired conversations: the conversation, ``turn`` (from 0, without gaps), ``role``, ``text`` and
    ``edit`` (K, R or I).  Edits are those of ``review_conversations``."""
    def repair(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = []
        for x in _stream(frames):
            place = 0
            for edit, who, said in x.repaired():
                if who is not None:
                    found.append((x.name, place, who, said, edit))
                    place += 1
                if len(found) >= 1000:
                    yield pd.DataFrame(found, columns=columns)
                    found = []
        yield pd.DataFrame(found, columns=columns)

    columns = ["name", turn, role, text, "edit"]
    schema = f"name string, `{turn}` long, `{role}` string, `{text}` string, edit string"
    return _named(_faulty(turns, conversation, turn, role, text).mapInPandas(repair, schema), turns, conversation)


def _named(found: DataFrame, turns: DataFrame, conversation: str) -> DataFrame:
    name: Column = F.col("name").cast(turns.schema[conversation].dataType)
    return found.select(name.alias(conversation), *(c for c in found.columns if c != "name"))
