"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlab.session import new_work_dir


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The smallest node (``component``) that each ``node`` of the undirected edges reaches.

    Each round first links every node's larger neighbours to the smallest node beside it, then does
    the same for the smaller neighbours.  Stars come to hang on the smallest node of their component in
    a number of rounds that grows with the logarithm of the longest path.  Only edges move, and each
    round is written to the shared folder, so lost executors cost one round at most.  Nodes without an
    edge to another node do not appear.
    """
    spark = edges.sparkSession
    folder = new_work_dir(spark, "components")
    links = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u != v").distinct()
    before, turn = None, 0
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        links = _hang(both, "v > u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()
        near = _hang(links, "true")
        links = (near.select(F.col("v").alias("u"), F.col("least").alias("v"))
                 .unionByName(near.select("u", F.col("least").alias("v"))).where("u != v").distinct())
        links.write.parquet(f"{folder}/{turn}")
        links = spark.read.schema(links.schema).parquet(f"{folder}/{turn}")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before, turn = now, turn + 1
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())


def _hang(pairs: DataFrame, keep: str) -> DataFrame:
    """Each pair (u, v) passing ``keep``, with the least node among u and all its neighbours."""
    least = pairs.groupBy("u").agg(F.min("v").alias("least"))
    return pairs.where(keep).join(least, "u").select("u", "v", F.least("u", "least").alias("least"))
