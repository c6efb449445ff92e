"""Importance resampling against a plain computation, and the radix sort against sorting."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from flightlab.llm import resampling
from flightlab.llm.resampling import radix_places, rank_documents, resample_documents


def plain_ranks(docs, target, percent=25, least=20):
    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return len(words), [zlib.crc32(f.encode()) % 10000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]

    corpus, wanted = (Counter(b for _, t in rows for b in features(t)[1]) for rows in (docs, target))
    s_all, t_all = corpus.total() + 10000, wanted.total() + 10000
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * s_all / ((corpus[b] + 1) * t_all)))
    rows = []
    for name, text in docs:
        n, found = features(text)
        weight = sum(map(gain, found)) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{'' if name is None else name}".encode()).hexdigest()[:8], 16)
        rows.append([name, n, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))])
    able = sorted((r for r in rows if r[1] >= least), key=lambda r: (-r[4], r[0] is None, r[0] or 0))
    for rank, row in enumerate(able, 1):
        row.append(rank if rank <= len(able) * percent // 100 else None)
    return sorted((tuple(r) if len(r) == 6 else (*r, None) for r in rows), key=str)


def made_up_texts(seed, n):
    draw = random.Random(seed)
    words = ["flight", "Delay", "ÉTÉ", "gate7", "a-b", "x", "naïve", "taxi\x85way", " ", "ARR"]
    return [" ".join(draw.choices(words, k=draw.choice([0, 1, 19, 20, 21, 40]))) for _ in range(n)]


def test_ranks_equal_plain_computation(spark, monkeypatch):
    monkeypatch.setattr(resampling, "_PIECE", 30)
    for ids in (lambda i: i, lambda i: 5 - i * 3_000_000_000):
        docs = [(ids(i), t) for i, t in enumerate(made_up_texts(1, 300))] + [(None, "w " * 25), (None, None), (7, None), (ids(3), "w " * 25)]
        docs += docs[:30]
        target = [(i, t) for i, t in enumerate(made_up_texts(2, 20))]
        frame = spark.createDataFrame([(i, t, 1, 2) for i, t in docs], "doc_id long, text string, rank int, place int").repartition(3)
        got = rank_documents(frame, spark.createDataFrame(target, "doc_id long, text string"))
        rows = sorted((tuple(r) for r in got.select("doc_id", "n_words", "n_features", "weight", "score", "rank").collect()), key=str)
        assert rows == plain_ranks(docs, target)


def test_sort_places_rows_by_all_digits(spark):
    draw = random.Random(3)
    rows = [(draw.choice([0, 1, 5000, 2**40 + draw.randrange(9)]), draw.randrange(2**20)) for _ in range(5000)]
    placed = radix_places(spark.createDataFrame(rows, "a long, b long"), [("a", 41), ("b", 20)]).orderBy("place").collect()
    assert [r.place for r in placed] == list(range(5000)) and [(r.a, r.b) for r in placed] == sorted(rows)


def test_drawn_documents_keep_their_columns(spark):
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(made_up_texts(4, 100))], "doc_id long, text string, source string")
    ranked = rank_documents(docs, docs).where("rank is not null")
    drawn = resample_documents(docs, docs)
    assert drawn.columns == docs.columns and {r.doc_id for r in drawn.collect()} == {r.doc_id for r in ranked.collect()}
    assert rank_documents(docs.limit(0), docs).count() == 0 and rank_documents(docs, docs.limit(0)).count() == 100
