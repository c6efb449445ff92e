"""Removal of earlier byte passages against a plain search, with made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from flightlab.llm import suffixes
from flightlab.llm.suffixes import Hashes, remove_earlier_passages, sort_suffixes

SCHEMA = "doc_id long, text string, marks string, id int"


def plain_removal(rows, window):
    name = lambda d: 2**63 if d is None else d
    least = {}
    for d, text in rows:
        data = (text or "").encode()
        for p in range(len(data) - window + 1):
            least[data[p:p + window]] = min(least.get(data[p:p + window], name(d)), name(d))
    found = []
    for d, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for p in range(len(data) - window + 1):
            if least[data[p:p + window]] < name(d):
                gone[p:p + window] = b"\1" * window
        kept = bytes(x for x, g in zip(data, gone) if not g)
        found.append((d, len(data), sum(gone), sum(g and not gone[i - 1] if i else g for i, g in enumerate(gone)), kept))
    return sorted(found, key=str)


def removal(spark, rows, window=50):
    frame = spark.createDataFrame([(d, t, "x", 1) for d, t in rows], SCHEMA).repartition(4)
    return sorted(((r[0], r[1], r[2], r[3], bytes(r[4])) for r in remove_earlier_passages(frame, window).collect()), key=str)


@pytest.fixture(scope="module")
def made_up():
    draw = random.Random(3)
    noise = lambda n: "".join(draw.choices("abcdefgh é", k=draw.randint(0, n)))
    passages = [noise(0) + "".join(draw.choices("abcdefgh é", k=900)) for _ in range(5)]
    line = "the one common line that so many of the pages here hold, word for word. "
    rows = []
    for i in range(250):
        text = noise(150)
        if draw.random() < .3:
            at = draw.randrange(900)
            text += draw.choice(passages)[at:at + draw.randint(10, 300)]
        text += (line if draw.random() < .5 else "") + noise(80)
        rows.append((draw.choice([i, i, i, i // 2, None]), draw.choice([text] * 5 + [None, ""])))
    return rows + rows[:20] + [(900, "ab" * 400), (901, "ab" * 300), (902, "x" * 3000), (903, "x" * 49), (904, "x" * 50)]


@pytest.mark.parametrize("few, sorted_rows, window", [(1024, 16_384, 50), (3, 64, 50), (1024, 100, 24)])
def test_removal_equals_plain_search(spark, made_up, monkeypatch, few, sorted_rows, window):
    monkeypatch.setattr(suffixes, "FEW", few)
    monkeypatch.setattr(suffixes, "SORTED", sorted_rows)
    assert removal(spark, made_up, window) == plain_removal(made_up, window)


def test_texts_longer_than_a_piece_are_whole(spark):
    draw = random.Random(8)
    long = "".join(draw.choices("abcdefghijklmnop", k=2_500_000))
    cut = long[1_048_000:1_049_000]
    found = {r[0]: r for r in removal(spark, [(1, long), (2, "start " + cut + " end"), (3, long + cut)])}
    assert found[1][2] == 0 and found[2][2:] == (1000, 1, b"start  end") and found[3][2:4] == (2_501_000, 1)


def test_empty_table(spark):
    assert removal(spark, []) == []


def test_suffixes_sort_like_their_bytes():
    draw = np.random.default_rng(1)
    data = draw.integers(97, 99, 4000, dtype=np.uint8)
    starts = draw.permutation(3900)
    group = np.sort(draw.integers(0, 9, 3900))
    order = sort_suffixes(Hashes(data), starts, group, 50)
    plain = sorted(range(3900), key=lambda i: (group[i], data[starts[i]:starts[i] + 50].tobytes(), i))
    assert order.tolist() == plain


def test_texts_that_share_less_than_a_window_are_not_sorted():
    draw = random.Random(4)
    texts = ["the same signal again" + "".join(draw.choices("abcdefghijklmnop", k=40)) for _ in range(12)]
    rows = pa.RecordBatch.from_pydict({"id": list(range(12)), "tag": pa.array([0] * 12, pa.int32()), "text": texts})
    packed = pa.Table.from_batches(suffixes._cut(iter([rows]), 50, 1))
    grams = suffixes.pieces_of([t.encode() for t in texts], 50)[0]["gram"]
    assert len(set(grams.tolist())) < len(grams)
    assert suffixes._settle(packed).num_rows == 0
