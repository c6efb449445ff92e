"""Embedding operators against brute force on small made-up vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from flightlab.llm.components import connected_components
from flightlab.llm.embeddings import near_duplicate_vectors, similar
from flightlab.llm.neighbours import _best_visited, nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, label int, links string"


@pytest.fixture(scope="module")
def rows():
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(12, 16))
    near = [(centres[i % 12] + draw.normal(size=16) * 0.12).astype(np.float32).tolist() for i in range(600)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0] * 3, near[0], near[0]]
    return [(i, v, i % 3 if i % 50 else None, "x") for i, v in enumerate(near + odd)]


def good(v):
    return bool(v) and all(x is not None and np.isfinite(x) for x in v) and any(v)


def test_components_of_a_long_path(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7)]
    got = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert got == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_similar_matches_the_full_product():
    draw = np.random.default_rng(6)
    x, y = draw.normal(size=(80, 32)), draw.normal(size=(60, 32))
    y[:20] = x[:20] * 3 + draw.normal(size=(20, 32)) * 0.3
    full = (x / np.linalg.norm(x, axis=1)[:, None]) @ (y / np.linalg.norm(y, axis=1)[:, None]).T
    assert (similar(x, y, 0.93) == (full >= 0.93)).all() and (full >= 0.93).any()


def test_near_duplicate_vectors_match_brute_force(spark, rows):
    got = {r["vec_id"]: r for r in near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    links = {i: set() for i, *_ in rows}
    for i, v, a, _ in rows:
        for j, w, b, _ in rows:
            if i != j and a is not None and a == b and good(v) and good(w) and len(v) == len(w):
                x, y = np.array(v, float), np.array(w, float)
                if x @ y / np.sqrt((x @ x) * (y @ y)) >= 0.93:
                    links[i].add(j)
    least = {i: i for i in links}
    for _ in links:
        least = {i: min([least[i], *(least[j] for j in links[i])]) for i in links}
    assert {i: (r["n_links"], r["component_id"], r["kept"]) for i, r in got.items()} == {
        i: (len(links[i]), least[i], least[i] == i) for i in links}
    assert any(links.values())


def test_nearest_neighbours_find_most_true_ones(spark, rows):
    vectors = spark.createDataFrame(rows, SCHEMA)
    got = nearest_neighbours(vectors, vectors.where("vec_id % 5 = 0"), k=10, leaf_rows=40).collect()
    usable = [(i, np.array(v, float)) for i, v, *_ in rows if good(v) and len(v) == 16]
    hits = total = 0
    for query, vector in usable:
        if query % 5 == 0:
            true = sorted((-float((v * vector).sum()), i) for i, v in usable if i != query)[:10]
            mine = sorted((r["rank"], r["vec_id"], r["score"]) for r in got if r["query_id"] == query)
            assert [m[0] for m in mine] == list(range(1, 11))
            assert [m[1:] for m in mine] == sorted((m[1:] for m in mine), key=lambda m: (-m[1], m[0]))
            hits, total = hits + len({i for _, i in true} & {m[1] for m in mine}), total + 10
    assert hits / total >= 0.9


def test_neighbours_outside_the_fitted_sample_are_found(spark):
    """A table ten times as large as the sample that shapes the tree; fewer visits to leaves find fewer."""
    draw = np.random.default_rng(9)
    centres = draw.normal(size=(40, 12))
    vectors = centres[np.arange(4000) % 40] + draw.normal(size=(4000, 12)) * 0.3
    table = spark.createDataFrame([(i, v.tolist(), 0, "x") for i, v in enumerate(vectors.astype(np.float32))], SCHEMA)
    got = nearest_neighbours(table, table.where("vec_id % 40 = 0"), k=10, fit_rows=400, leaf_rows=60).collect()
    scores = vectors.astype(np.float32).astype(float)[::40] @ vectors.astype(np.float32).astype(float).T
    scores[np.arange(100), np.arange(0, 4000, 40)] = -np.inf
    true = {(40 * i, int(j)) for i, row in enumerate(scores) for j in np.argsort(-row)[:10]}
    assert len(got) == 1000 and len(true & {(r["query_id"], r["vec_id"]) for r in got}) >= 900
    few = nearest_neighbours(table, table.where("vec_id % 40 = 0"), k=10, recall=0.01, fit_rows=400, leaf_rows=60).collect()
    assert len(true & {(r["query_id"], r["vec_id"]) for r in few}) < 800


def test_repeated_rows_leave_neighbours_in_place(spark, rows):
    """Every row three times, and one id with a vector near each query."""
    once = [r for r in rows if good(r[1]) and len(r[1]) == 16]
    many = once * 3 + [(9999, v, label, "x") for _, v, label, _ in once[:100]]
    vectors = spark.createDataFrame(many, SCHEMA)
    got = nearest_neighbours(vectors, vectors.where("vec_id < 40"), k=10, leaf_rows=40, recall=1.0).collect()
    hits = 0
    for query, vector, *_ in once[:40]:
        scores = {}
        for i, v, *_ in many:
            if i != query:
                scores[i] = max(scores.get(i, -np.inf), float(np.dot(np.array(v, float), np.array(vector, float))))
        mine = [r["vec_id"] for r in sorted(got, key=lambda r: r["rank"]) if r["query_id"] == query]
        assert len(mine) == len(set(mine)) == 10
        hits += len(set(mine) & set(sorted(scores, key=lambda i: (-scores[i], i))[:10]))
    assert hits >= 0.95 * 400


def test_every_vector_length_is_searched(spark, rows):
    short = [(5000 + i, v[:4], 0, "x") for i, v, *_ in rows[:30]]
    vectors = spark.createDataFrame(rows[:60] + short, SCHEMA)
    got = nearest_neighbours(vectors, vectors.where("vec_id in (3, 5003)"), k=10, recall=1.0).collect()
    for query, vector, *_ in (rows[3], short[3]):
        true = sorted((-float(np.dot(v, vector)), i) for i, v, *_ in rows[:60] + short if i != query and len(v) == len(vector))
        assert [r["vec_id"] for r in sorted(got, key=lambda r: r["rank"]) if r["query_id"] == query] == [i for _, i in true[:10]]


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert near_duplicate_vectors(none).count() == 0 and nearest_neighbours(none, none).count() == 0


def test_vectors_without_queries(spark, rows):
    vectors = spark.createDataFrame(rows[:30], SCHEMA)
    assert nearest_neighbours(vectors, vectors.where("vec_id < 0")).count() == 0


def test_one_copy_of_a_query_searches_all_its_leaves_in_a_section():
    draw = np.random.default_rng(6)
    x, leaf = draw.normal(size=(90, 4)), np.repeat([5, 6, 7], 30)
    rows = pa.table({"id": np.arange(90), "vector": x.tolist(), "leaf": leaf})
    visited = np.array([[1, 0, 1], [0, 1, 0]], bool)
    queries = pa.table({"id": [3, 500], "vector": x[[3, 40]].tolist(), "floor": [-np.inf, -np.inf],
                        "leaves": pa.array([v.tobytes() for v in np.packbits(visited, axis=1)], pa.binary())})
    found = _best_visited(queries, rows, 8, 5).to_pydict()
    for own, vector, leaves in ((3, x[3], (5, 7)), (500, x[40], (6,))):
        near = sorted((i for i in range(90) if leaf[i] in leaves and i != own), key=lambda i: -(x[i] @ vector))[:8]
        assert [i for q, i in zip(found["query_id"], found["id"]) if q == own] == near
