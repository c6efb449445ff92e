"""Weights of places in a network of weighted links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlab.session import stored


#: Passes over the links between two looks at how much still changes.
PASSES = 8


def pagerank(links: DataFrame, source: str, target: str, weight: str, damping: float = 0.85, error: float = 1e-6) -> DataFrame:
    """(``node``, ``rank``) of every node: the share of time spent there by one who follows links in proportion to their
    weight, and with probability 1 - ``damping`` starts anew anywhere.  From a node without links one goes anywhere.

    ``links`` has one row per pair of nodes.  Each pass sends the last change of every rank along the links and adds what
    arrives.  What starts anew is the same everywhere, whatever led there, so it only scales the ranks, which are made to
    sum to 1 at the end.  Passes go on until no rank can be off by more than ``error`` of itself: each shrinks the change
    by ``damping`` at least, which bounds all that is to come, and no rank is below (1 - damping) / nodes.  The ranks are
    written to the shared folder every few passes.
    """
    links = stored(links.select(F.col(source).alias("from"), F.col(target).alias("node"), F.col(weight).alias("weight")), "links")
    out = links.groupBy("from").agg(F.sum("weight").alias("all"))
    nodes = links.select("from").union(links.select("node")).distinct()
    moves = stored(links.join(out, "from").select("from", "node", (F.col("weight") / F.col("all") * damping).alias("share"))
                   # A node also keeps the rank it has.
                   .unionByName(nodes.select("from", F.col("from").alias("node"), F.lit(None).cast("double").alias("share"))), "moves")
    kept, n = F.col("share").isNull(), moves.where("share is null").count()
    if not n:
        return moves.select("node", F.lit(0.0).alias("rank"))
    first = F.coalesce(F.sum("share"), F.lit(0.0)) / n + (1 - damping) / n
    ranks = moves.groupBy("node").agg(first.alias("rank")).withColumn("change", F.col("rank") - 1.0 / n)
    while True:
        for _ in range(PASSES):
            moved = F.sum(F.when(kept, 0.0).otherwise(F.col("change") * F.col("share")))
            ranks = (moves.join(ranks.withColumnRenamed("node", "from"), "from").groupBy("node")
                     .agg((F.sum(F.when(kept, F.col("rank")).otherwise(0.0)) + moved).alias("rank"), moved.alias("change")))
        ranks = stored(ranks, "ranks")
        left, total = ranks.agg(F.sum(F.abs("change")), F.sum("rank")).first()
        if left * damping / (1 - damping) <= error / 2 * (1 - damping) / n:
            return ranks.select("node", (F.col("rank") / total).alias("rank"))
