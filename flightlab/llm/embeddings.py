"""Near-duplicate embeddings within a label, compared tile by tile in the order of principal directions."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlab.llm.components import connected_components
from flightlab.llm.tiles import compare_tiles
from flightlab.llm.vectors import matrix, usable
from flightlab.session import new_work_dir

_PAIRS = 20_000


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.93, id: str = "vec_id", vector: str = "embedding",
                           label: str = "label") -> DataFrame:
    """One row per vector: the id, ``n_links``, ``component_id`` and ``kept``.

    Vectors of one (not null) label and one length link when their cosine is at least ``threshold``.
    ``n_links`` counts the other vectors linked directly, ``component_id`` is the smallest id that links
    reach and ``kept`` marks its bearer.  Vectors that are null, empty, zero or hold a null or non-finite
    component link with nothing.

    Equal vectors are compared once and counted as often as they occur.
    """
    spark, folder = vectors.sparkSession, new_work_dir(vectors.sparkSession, "near-duplicate-vectors")
    named = vectors.select(
        F.col(id).alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector"),
        F.when(usable(vector) & F.col(label).isNotNull(),
               F.concat_ws("/", F.xxhash64(label, vector), F.xxhash64(F.lit(1), vector, label))).alias("node"))
    nodes = named.where("node is not null").groupBy("node").agg(
        F.first(F.struct("label", "vector")).alias("x"), F.count("*").alias("copies"), F.min("id").alias("least"))
    nodes = nodes.select("node", "copies", "least", "x.label", "x.vector", F.size("x.vector").alias("length"))
    sizes = nodes.groupBy("label", "length").agg(F.count("*").alias("rows"))
    found = compare_tiles(nodes.drop("least").join(sizes, ["label", "length"]), ["label", "length"], "node",
                          lambda x, y: _links(x, y, threshold), "node string, root string, links long")
    found.write.parquet(f"{folder}/links")
    found = spark.read.schema(found.schema).parquet(f"{folder}/links")

    reached = connected_components(found.where("node != root"), "node", "root")
    groups = (nodes.select("node", "copies", "least").join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
              .join(reached, "node", "left").withColumn("component", F.coalesce("component", "node")))
    least = groups.groupBy("component").agg(F.min("least").alias("component_id"))
    groups = groups.join(least, "component").select(
        "node", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return (named.select("id", "node").join(groups, "node", "left")
            .withColumn("component_id", F.coalesce("component_id", "id"))
            .select(F.col("id").alias(id), F.coalesce("n_links", F.lit(0)).alias("n_links"), "component_id",
                    F.col("id").eqNullSafe(F.col("component_id")).alias("kept")))


def _links(x: pa.Table, y: pa.Table, threshold: float) -> pa.Table:
    """For each node of two tiles that has a link between them: a common root for all nodes that those
    links connect, and the number of vectors it links with."""
    u = matrix(x["vector"])
    v = u if x is y else matrix(y["vector"])
    linked = similar(u, v, threshold)
    if x is y:
        np.fill_diagonal(linked, False)
    rows, columns = _roots(linked, x is y)
    parts = []
    for table, other, links, roots in ((x, y, linked, rows), (y, x, linked.T, columns)):
        some = np.flatnonzero(links.any(axis=1))
        count = links[some] @ np.asarray(other["copies"])
        parts.append(pa.table({"node": table["node"].take(pa.array(some)), "root": x["node"].take(pa.array(roots[some])),
                               "links": pa.array(count, pa.int64())}))
        if x is y:
            break
    return pa.concat_tables(parts)


def similar(x: np.ndarray, y: np.ndarray, threshold: float) -> np.ndarray:
    """Which rows of x and y have a cosine of at least ``threshold``.

    Products are summed along the principal directions of both tiles, the strongest first.  What the
    remaining directions can add is at most the product of the remaining lengths, so the sum stops for
    pairs that can no longer reach the threshold.  Pairs that stay are decided on the original vectors.
    """
    x = x / np.abs(x).max(axis=1, keepdims=True)
    y = y / np.abs(y).max(axis=1, keepdims=True)
    x /= np.sqrt((x * x).sum(axis=1, keepdims=True))
    y /= np.sqrt((y * y).sum(axis=1, keepdims=True))
    _, basis = np.linalg.eigh(x.T @ x + y.T @ y)
    u, v = x @ basis[:, ::-1], y @ basis[:, ::-1]
    left, right = (np.sqrt(np.maximum(0, 1 - np.cumsum(z * z, axis=1))) for z in (u, v))
    sums, at, size = np.zeros((len(x), len(y))), 0, x.shape[1]
    alive = np.ones(sums.shape, bool)
    while at < size and alive.mean() > 0.02:
        end = min(size, max(8, 2 * at))
        sums += u[:, at:end] @ v[:, at:end].T
        alive = sums + np.outer(left[:, end - 1], right[:, end - 1]) >= threshold - 1e-6
        at = end
    i, j = np.nonzero(alive)
    out = np.zeros(sums.shape, bool)
    for k in range(0, len(i), _PAIRS):
        a, b = i[k:k + _PAIRS], j[k:k + _PAIRS]
        out[a, b] = (x[a] * y[b]).sum(axis=1) >= threshold
    return out


def _roots(linked: np.ndarray, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """The smallest row index that links reach, for each row and each column."""
    n = linked.shape[0]
    rows = np.arange(n)
    while True:
        columns = rows.copy() if same else np.where(linked, rows[:, None], n).min(axis=0, initial=n)
        after = np.minimum(rows, np.where(linked, columns[None, :], n).min(axis=1, initial=n))
        if (after == rows).all():
            return rows, columns
        rows = after
