"""Mixing of text sources to target weights by repeating and thinning whole documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightlab.session import new_work_dir

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str = "text") -> Column:
    """Words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, most: float = 3.0) -> DataFrame:
    """Adds ``target`` to one row per source (``source_size``, ``weight``).

    The sources share the total of all sizes by weight.  A target stops at ``most`` times its source's
    size, and the others share what is left over by weight until none is above.  With the sources in the
    order in which they reach their limit, the final share per unit of weight is the largest that any
    split into limited and unlimited sources gives.  The table has one row per source, so its windows
    are small.
    """
    limit = F.col("source_size") * F.lit(most)
    order = Window.orderBy(limit / F.col("weight"), "source")
    before = F.coalesce(F.sum(limit).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weights = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    everything = Window.partitionBy()
    share = (F.sum("source_size").over(everything) - before) / weights
    return (sources.withColumn("share", share).withColumn("share", F.max("share").over(everything))
            .withColumn("target", F.least(limit, F.col("share") * F.col("weight"))).drop("share"))


#: What ``plan_mix`` adds.
PLANNED = ["size", "source_size", "target", "copies"]


def plan_mix(docs: DataFrame, weights: DataFrame | None = None, most: float = 3.0, seed: int = 0, id: str = "doc_id",
             text: str = "text", source: str = "source") -> DataFrame:
    """Adds to each document ``size`` (words), ``source_size``, ``target`` (both of its source) and ``copies``.

    ``weights`` has one row per ``source`` with its ``weight``; without it the sources, by code point and null
    last, weigh 1, 2, 3 and so on again.  Sources without a weight are left out of the mix.  A document is taken
    as often as its source's rate (target over size) has whole units, and once more with the remaining
    fraction as its probability, drawn from a hash of its id, its text and the seed, so reruns agree and
    documents without an id are drawn one by one.  Documents without words are taken at the same rate.  A source of
    no words has the target 0 and no copies.

    The per-source table is written to the shared folder: Spark then knows its size and broadcasts it only if
    it is small.  Columns of the names added are replaced.
    """
    planned = _planned(docs, weights, most, seed, id, text, source)
    return planned.select(*(F.col("doc")[c].alias(c) for c in docs.columns if c not in PLANNED), *PLANNED)


def _planned(docs: DataFrame, weights: DataFrame | None = None, most: float = 3.0, seed: int = 0, id: str = "doc_id",
             text: str = "text", source: str = "source") -> DataFrame:
    """Each document (``doc``) with what the mix plans for it."""
    spark, path = docs.sparkSession, new_work_dir(docs.sparkSession, "mix-sources")
    name = F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))
    sized = docs.select(F.struct("*").alias("doc"), name.alias("_source"), word_count(text).alias("size"))
    sources = sized.groupBy("_source").agg(F.first(F.col("doc")[source]).alias("source"), F.sum("size").alias("source_size"))
    if weights is None:
        turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
        sources = sources.withColumn("weight", (turn - 1) % 3 + 1)
    else:
        given = weights.select(F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("_source"), "weight")
        sources = sources.join(given.where("weight > 0"), "_source")
    targets = source_targets(sources, most).select("_source", "source_size", "target")
    targets.write.parquet(path)
    targets = spark.read.schema(targets.schema).parquet(path)

    rate = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(most))).otherwise(0.0)
    drawn = F.shiftrightunsigned(F.xxhash64(F.col("doc")[id], F.col("doc")[text], F.lit(seed)), 11) / F.lit(float(1 << 53))
    copies = F.floor("_rate") + (drawn < F.col("_rate") - F.floor("_rate")).cast("long")
    return (sized.join(targets, "_source", "left" if weights is None else "inner").withColumn("_rate", rate)
            .select("doc", "size", "source_size", "target", copies.alias("copies")))


def take_mix(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix, each as often as it is taken, with the columns of ``docs``."""
    taken = _planned(docs, **options).where("copies > 0").select("doc", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return taken.select("doc.*")
