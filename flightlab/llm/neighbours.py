"""Approximate nearest neighbours by inner product through a hierarchical k-means tree.

The tree is fitted on a bounded sample; every row is then filed under a leaf.  A query visits leaves
best bin first: of the open branches, the one with the nearest centre comes next.  How many leaves a query
visits is calibrated: it grows until sample queries find the wanted share of their true neighbours.

Leaves that lie together in the tree form sections.  A query travels once to each section in which it visits a leaf,
with a list of these leaves, so what is moved does not grow with the number of leaves visited.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlab.llm.vectors import matrix, usable
from flightlab.session import new_work_dir

#: Rows and queries of a section that one task compares at most, about, and the fewest rows worth a section.
BLOCK, FEWEST = 65_536, 4096


@dataclass
class Tree:
    """Inner nodes hold children and their centres; ``leaf`` numbers the leaves."""

    centres: list[np.ndarray] = field(default_factory=list)
    children: list[list[int]] = field(default_factory=list)
    leaf: list[int] = field(default_factory=list)
    leaves: int = 0

    def grow(self, rows: np.ndarray, weight: float, leaf_rows: int, branches: int, random: np.random.Generator) -> int:
        """Split the sample rows, each standing for ``weight`` rows, and return the new node."""
        node = len(self.leaf)
        self.centres.append(np.empty((0, rows.shape[1])))
        self.children.append([])
        self.leaf.append(-1)
        parts = []
        if len(rows) * weight > leaf_rows and len(rows) >= 4 * branches:
            centres, group = _k_means(rows, branches, random)
            parts = [(centres[k], rows[group == k]) for k in range(len(centres)) if (group == k).any()]
        if len(parts) < 2:
            self.leaf[node], self.leaves = self.leaves, self.leaves + 1
            return node
        self.centres[node] = np.stack([centre for centre, _ in parts])
        self.children[node] = [self.grow(part, weight, leaf_rows, branches, random) for _, part in parts]
        return node

    def file(self, rows: np.ndarray) -> np.ndarray:
        """The leaf of each row."""
        out = np.zeros(len(rows), np.int32)
        todo = [(0, np.arange(len(rows)))]
        while todo:
            node, at = todo.pop()
            if self.leaf[node] >= 0:
                out[at] = self.leaf[node]
            elif len(at):
                near = _nearest(rows[at], self.centres[node])
                todo += [(child, at[near == k]) for k, child in enumerate(self.children[node])]
        return out

    def away(self, queries: np.ndarray) -> np.ndarray:
        """A number for each query and leaf that grows in the order of visits: the largest distance to a centre on the
        way to the leaf, as that branch opens last, and among equals the distance to the leaf itself."""
        out = np.zeros((len(queries), self.leaves))
        todo = [(0, np.zeros(len(queries)), np.zeros(len(queries)))]
        while todo:
            node, reached, last = todo.pop()
            if self.leaf[node] >= 0:
                out[:, self.leaf[node]] = reached + 1e-9 * last
            else:
                centres = self.centres[node]
                away = (queries * queries).sum(axis=1)[:, None] - 2 * queries @ centres.T + (centres * centres).sum(axis=1)
                todo += [(child, np.maximum(reached, away[:, k]), away[:, k]) for k, child in enumerate(self.children[node])]
        return out

    def visits(self, queries: np.ndarray, most: int, ids: np.ndarray, least: int) -> np.ndarray:
        """Which leaves each query visits: the first ``most``, and further ones until they hold ``least`` ids (``ids``
        has those of each leaf)."""
        away, out = self.away(queries), np.zeros((len(queries), self.leaves), bool)
        most = min(most, self.leaves)
        np.put_along_axis(out, np.argpartition(away, most - 1, axis=1)[:, :most], True, axis=1)
        for i in np.flatnonzero(out @ ids < least):
            order = np.argsort(away[i], kind="stable")
            out[i, order[:np.searchsorted(np.cumsum(ids[order]), least) + 1]] = True
        return out


def _nearest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres * centres).sum(axis=1) - 2 * rows @ centres.T, axis=1)


def _k_means(rows: np.ndarray, k: int, random: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    centres = rows[random.choice(len(rows), k, replace=False)]
    for _ in range(10):
        group = _nearest(rows, centres)
        centres = np.stack([rows[group == i].mean(axis=0) if (group == i).any() else centres[i] for i in range(k)])
    return centres, _nearest(rows, centres)


def _lifted(rows: np.ndarray, longest: float) -> np.ndarray:
    """Rows with a further component that gives all the length ``longest``, so that the largest inner
    product is the smallest distance."""
    return np.column_stack([rows, np.sqrt(np.maximum(0, longest**2 - (rows * rows).sum(axis=1)))])


def _aimed(queries: np.ndarray, longest: float) -> np.ndarray:
    length = np.sqrt((queries * queries).sum(axis=1, keepdims=True))
    return np.column_stack([queries * (longest / length), np.zeros(len(queries))])


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, id: str = "vec_id", vector: str = "embedding",
                       recall: float = 0.95, fit_rows: int = 20_000, calibration_queries: int = 200,
                       leaf_rows: int = 400, branches: int = 8) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product found for each query.

    Returns ``query_id``, ``rank`` (from 1), the id and ``score`` (the product of the original vectors in
    double precision), nearest first and ties to the smaller id; all candidates if there are fewer.  A
    query does not find rows of its own id, and rows that share an id count once.  Vectors that are null, empty, zero or hold null or
    non-finite components take no part, nor do ids that are null.  Only vectors of the same length are
    compared; each length has a tree of its own.

    ``fit_rows`` bounds the sample that shapes the tree (every row is filed and can be found), and
    ``calibration_queries`` the queries compared with all rows to set how many leaves are visited.  Neighbours come from
    the visited leaves alone; a query visits more of them as long as they hold fewer than ``k`` other ids.  The sample only
    tells each query a score to reach: ``k`` of its rows in the visited leaves do, so worse ones need not be returned.
    """
    spark, folder = vectors.sparkSession, new_work_dir(vectors.sparkSession, "neighbours")
    # Single precision travels as it is; all products are taken in double precision.
    kind = "array<float>" if {dict(df.dtypes)[vector] for df in (vectors, queries)} == {"array<float>"} else "array<double>"
    clean = lambda df: df.where(usable(vector) & F.col(id).isNotNull()).select(
        F.col(id).alias("id"), F.col(vector).cast(kind).alias("vector"))
    base, asked = clean(vectors), clean(queries)
    lengths = base.groupBy(F.size("vector").alias("length")).agg(
        F.count("*").alias("n"), F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))).alias("square"))
    found = [_neighbours_of_length(base.where(F.size("vector") == x["length"]), asked.where(F.size("vector") == x["length"]),
                                   x["n"], float(np.sqrt(x["square"])), f"{folder}/{x['length']}", k, recall, fit_rows,
                                   calibration_queries, leaf_rows, branches) for x in lengths.orderBy("length").collect()]
    if not found:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double").toDF("query_id", "rank", id, "score")
    found = reduce(DataFrame.unionByName, found).groupBy("query_id", "id").agg(F.max("score").alias("score"))
    return _ranked(found, k).select("query_id", "rank", F.col("id").alias(id), "score")


def _neighbours_of_length(base: DataFrame, asked: DataFrame, count: int, longest: float, folder: str, k: int, recall: float,
                          fit_rows: int, calibration_queries: int, leaf_rows: int, branches: int) -> DataFrame:
    """The neighbours found among ``count`` vectors of one length: the k best for each query and more, some of them
    repeated."""
    spark = base.sparkSession
    kinds = dict(base.dtypes)
    schema = f"query_id {kinds['id']}, id {kinds['id']}, score double"
    pick = lambda df, n, of, seed: df.where(F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1 << 30)) < int(min(1, 1.2 * n / of) * (1 << 30))).limit(n)
    picked = pick(base, fit_rows, count, 1).toArrow()
    sample = matrix(picked["vector"])
    tree = Tree()
    tree.grow(_lifted(sample, longest), count / max(1, len(sample)), leaf_rows, branches, np.random.default_rng(1))
    tree, known = spark.sparkContext.broadcast(tree), _known(picked, sample, tree.file(_lifted(sample, longest)))
    shared = spark.sparkContext.broadcast(known)

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for x in batches:
            yield x.append_column("leaf", pa.array(tree.value.file(_lifted(matrix(x.column("vector")), longest))))

    filed = base.mapInArrow(file, f"id {kinds['id']}, vector {kinds['vector']}, leaf int")
    filed.write.parquet(f"{folder}/rows")
    filed = spark.read.schema(filed.schema).parquet(f"{folder}/rows")

    tried = pick(asked, calibration_queries, max(1, asked.count()), 2).toArrow()
    most = _leaves_needed(filed, tried, _floors(matrix(tried["vector"]), np.asarray(tried["id"]), known, k), tree, longest, k, recall, schema)

    ids, rows = np.zeros(tree.value.leaves, np.int64), np.zeros(tree.value.leaves, np.int64)
    for leaf, n, distinct in filed.groupBy("leaf").agg(F.count("*"), F.approx_count_distinct("id")).collect():
        rows[leaf], ids[leaf] = n, distinct
    section_rows = min(BLOCK, max(FEWEST, count // (4 * spark.sparkContext.defaultParallelism)))
    section = np.unique((np.cumsum(rows) - rows) // section_rows, return_inverse=True)[1]
    first = np.flatnonzero(np.r_[True, section[1:] != section[:-1]])

    def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1024):
                x = batch.slice(at, 1024)
                asking = matrix(x.column("vector"))
                found = tree.value.visits(_aimed(asking, longest), most, ids, 2 * k)
                x = x.append_column("floor", pa.array(_floors(asking, np.asarray(x.column("id")), shared.value, k, found)))
                for number, leaves in enumerate(np.split(found, first[1:], axis=1)):
                    some = np.flatnonzero(leaves.any(axis=1))
                    packed = pa.array([row.tobytes() for row in np.packbits(leaves[some], axis=1)], pa.binary())
                    yield (x.take(pa.array(some)).append_column("section", pa.array(np.full(len(some), number, np.int32)))
                           .append_column("leaves", packed))

    visited = asked.mapInArrow(visits, f"id {kinds['id']}, vector {kinds['vector']}, floor double, section int, leaves binary")
    visited.write.parquet(f"{folder}/queries")
    visited = spark.read.schema(visited.schema).parquet(f"{folder}/queries")

    asking = dict(visited.groupBy("section").count().collect())
    held = np.bincount(section, weights=rows)
    # A section exceeds its size by a leaf at most; only one with a very large leaf is cut.
    sizes = spark.createDataFrame([(i, int(np.ceil(held[i] / (2 * BLOCK))), int(np.ceil(n / BLOCK))) for i, n in asking.items() if held[i]],
                                  "section int, row_blocks int, query_blocks int")
    sections = spark.createDataFrame(list(enumerate(section.tolist())), "leaf int, section int")

    def dealt(df: DataFrame, own: str, other: str, asks: bool) -> DataFrame:
        return (df.join(F.broadcast(sizes), "section").withColumn(own, F.pmod(F.xxhash64("id", F.lit(3)), F.col(f"{own}_blocks")).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(f"{other}_blocks") - 1)))
                .select("section", "row", "query", "id", "vector", *(F.col(c) if c in df.columns else F.lit(None).cast(kind).alias(c)
                                                                     for c, kind in (("leaf", "int"), ("floor", "double"), ("leaves", "binary"))),
                        F.lit(asks).alias("asks")))

    def search(table: pa.Table) -> pa.Table:
        asks = table["asks"]
        return _best_visited(table.filter(asks), table.filter(pa.compute.invert(asks)), k, int(first[table["section"][0].as_py()]))

    return (dealt(filed.join(F.broadcast(sections), "leaf"), "row", "query", False).unionByName(dealt(visited, "query", "row", True))
            .groupBy("section", "row", "query").applyInArrow(search, schema))


def _best_visited(queries: pa.Table, rows: pa.Table, k: int, first: int) -> pa.Table:
    """The k best ids for each query among the rows in the leaves it visits, each with its best row, without scores below
    the query's floor.  Bit i of a query's ``leaves`` stands for leaf ``first`` + i."""
    turns, found, scores = [], [], []
    if len(queries) and len(rows):
        rows = rows.sort_by("leaf")
        x, ids, leaf = matrix(rows["vector"]), np.asarray(rows["id"]), np.asarray(rows["leaf"])
        starts = np.flatnonzero(np.r_[True, leaf[1:] != leaf[:-1]])
        for at in range(0, len(queries), FEWEST):
            some = queries.slice(at, FEWEST)
            q, own, floors = matrix(some["vector"]), np.asarray(some["id"]), np.asarray(some["floor"])
            visited = np.unpackbits(np.frombuffer(b"".join(some["leaves"].to_pylist()), np.uint8).reshape(len(q), -1), axis=1).astype(bool)
            # Products of matrices round otherwise than the scores returned.
            rough_floors = floors - 1e-9 * (1 + np.where(np.isfinite(floors), np.abs(floors), 0))
            best = [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
            waiting, count = [best], 0
            for start, end in zip(starts, np.r_[starts[1:], len(x)]):
                asks = np.flatnonzero(visited[:, leaf[start] - first])
                step = max(1, (1 << 20) // max(1, len(asks)))
                for low in range(start, end, step):
                    i, j = np.nonzero(q[asks] @ x[low:min(end, low + step)].T >= rough_floors[asks, None])
                    i, j = asks[i], j + low
                    exact = np.concatenate([(x[j[s:s + BLOCK]] * q[i[s:s + BLOCK]]).sum(axis=1) for s in range(0, len(i), BLOCK)] or [np.empty(0)])
                    keep = (exact >= floors[i]) & (ids[j] != own[i])
                    waiting.append([i[keep], j[keep], exact[keep]])
                    count += len(waiting[-1][0])
                    if count > 1 << 20:
                        waiting, count = [_first(waiting, ids, k)], 0
            i, j, exact = _first(waiting, ids, k)
            turns.append(i + at)
            found.append(j)
            scores.append(exact)
    join = lambda parts, kind: pa.array(np.concatenate(parts) if parts else np.empty(0, kind))
    return pa.table({"query_id": queries["id"].take(join(turns, np.int64)), "id": rows["id"].take(join(found, np.int64)),
                     "score": join(scores, np.float64)})


def _first(parts: list[list[np.ndarray]], ids: np.ndarray, k: int) -> list[np.ndarray]:
    """Of all (query, row, score), the k best ids of each query, ties to the smaller id, each with its best row."""
    i, j, score = (np.concatenate(x) for x in zip(*parts))
    order = np.lexsort((-score, ids[j], i))
    i, j, score = i[order], j[order], score[order]
    new = np.r_[True, (i[1:] != i[:-1]) | (ids[j[1:]] != ids[j[:-1]])][:len(i)]
    i, j, score = i[new], j[new], score[new]
    order = np.lexsort((-score, i))
    i, j, score = i[order], j[order], score[order]
    start = np.flatnonzero(np.r_[True, i[1:] != i[:-1]][:len(i)])
    near = np.arange(len(i)) - np.repeat(start, np.diff(np.r_[start, len(i)])) < k
    return [i[near], j[near], score[near]]


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _known(picked: pa.Table, sample: np.ndarray, leaves: np.ndarray) -> dict[str, np.ndarray]:
    """The sample with its leaves, one row for each id."""
    ids, first = np.unique(np.asarray(picked["id"]), return_index=True)
    return {"id": ids, "rows": sample[first], "leaf": leaves[first]}


def _floors(queries: np.ndarray, own: np.ndarray, known: dict[str, np.ndarray], k: int, visited: np.ndarray | None = None) -> np.ndarray:
    """A score that k other ids reach for each query, by the known rows in the leaves it visits (in all, if not given).
    Minus infinity if those hold fewer than k ids."""
    ids, rows, filed = known["id"], known["rows"], known["leaf"]
    floors = np.full(len(queries), -np.inf)
    if len(ids) < k:
        return floors
    longest = np.sqrt((rows * rows).sum(axis=1).max())
    step = max(1, (1 << 20) // len(ids))
    for at in range(0, len(queries), step):
        some = queries[at:at + step]
        scores = some @ rows.T
        scores[own[at:at + step, None] == ids[None, :]] = -np.inf
        if visited is not None:
            scores[~visited[at:at + step][:, filed]] = -np.inf
        # Products of matrices round otherwise than the scores returned.
        floors[at:at + step] = np.partition(scores, -k, axis=1)[:, -k] - 1e-12 * longest * np.sqrt((some * some).sum(axis=1))
    return floors


def _best(queries: pa.Table, rows: pa.Table, k: int, floors: np.ndarray | None = None) -> pa.Table:
    """The k best ids for each query, each with its best row, without scores below the query's floor.  Equal
    vectors get bit-equal scores, so that ties are seen.  ``turn`` numbers the queries and ``row`` the rows."""
    picked, owner, scores = [], [], []
    if len(queries) and len(rows):
        q, x = matrix(queries["vector"]), matrix(rows["vector"])
        own, ids = np.asarray(queries["id"]), np.asarray(rows["id"])
        by_id = np.argsort(ids, kind="stable")
        first = np.flatnonzero(np.r_[True, ids[by_id][1:] != ids[by_id][:-1]])
        repeated = len(first) < len(ids)
        floors = np.full(len(q), -np.inf) if floors is None else floors
        step = max(1, min(256, (1 << 20) // len(x)))
        for at in range(0, len(q), step):
            rough = q[at:at + step] @ x.T
            rough[own[at:at + step, None] == ids[None, :]] = -np.inf
            best = np.maximum.reduceat(rough[:, by_id], first, axis=1) if repeated else rough
            last = np.partition(best, -k, axis=1)[:, -k] if k < len(first) else np.full(len(rough), -np.inf)
            last = np.maximum(last, floors[at:at + step])
            for i, row in enumerate(rough):
                near = np.flatnonzero((row >= last[i] - 1e-9 * (1 + abs(last[i]) if np.isfinite(last[i]) else 1)) & (row > -np.inf))
                exact = (x[near] * q[at + i]).sum(axis=1)
                near, exact = near[exact >= floors[at + i]], exact[exact >= floors[at + i]]
                order = np.lexsort((ids[near], -exact))
                if repeated:
                    order = order[np.sort(np.unique(ids[near][order], return_index=True)[1])]
                order = order[:k]
                picked.append(near[order])
                scores.append(exact[order])
                owner.append(np.full(len(order), at + i))
    join = lambda parts, kind: np.concatenate(parts) if parts else np.empty(0, kind)
    row, turn = pa.array(join(picked, np.int64)), pa.array(join(owner, np.int64))
    return pa.table({"query_id": queries["id"].take(turn), "id": rows["id"].take(row), "score": pa.array(join(scores, np.float64)),
                     "turn": turn, "row": row})


def _leaves_needed(filed: DataFrame, tried: pa.Table, floors: np.ndarray, tree, longest: float, k: int, recall: float, schema: str) -> int:
    """How many leaves the tried queries must visit to find the wanted share of their true neighbours."""
    def exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _best(tried, pa.Table.from_batches([batch]), k, floors)
            found = found.append_column("leaf", pa.chunked_array([batch.column("leaf")]).take(found["row"]))
            yield from found.drop_columns(["turn", "row"]).combine_chunks().to_batches()

    if not len(tried):
        return 1
    found = filed.mapInArrow(exact, f"{schema}, leaf int").groupBy("query_id", "id").agg(
        F.max("score").alias("score"), F.max_by("leaf", "score").alias("leaf"))
    true = _ranked(found, k).select("query_id", "leaf").collect()
    turns = {}
    for query, away in zip(tried["id"].to_pylist(), tree.value.away(_aimed(matrix(tried["vector"]), longest))):
        turns[query] = np.argsort(np.argsort(away, kind="stable")) + 1
    needed = sorted(int(turns[row["query_id"]][row["leaf"]]) for row in true)
    return needed[min(len(needed) - 1, int(np.ceil(recall * len(needed))))] if needed else 1
