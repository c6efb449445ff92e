"""Shards that all hold the same mixture of sources, by proportional interleaving."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightlab.session import checkpoint_root


def assign_shards(rows: DataFrame, shards: int, stratum: str = "source", id: str = "doc_id", seed: int = 0) -> DataFrame:
    """Adds ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard) to each row.

    Within each stratum (null is one of its own) rows are shuffled by a seeded hash of the id and ranked.
    Sorted by rank over stratum size, the strata interleave in proportion, so equal cuts of that order match the
    mixture; row counts differ by at most one.  Reruns agree.  Pass narrow rows: they are sorted twice.  No
    stratum or shard has to fit one task, as rows are numbered from per-partition counts.
    """
    name = F.coalesce(F.concat(F.lit("="), F.col(stratum).cast("string")), F.lit(""))
    mixed = rows.withColumns({"_stratum": name, "_draw": F.xxhash64(F.col(id), F.lit(seed))})
    others = [c for c in rows.columns if c not in (stratum, id)]
    ranked = _number(mixed, ["_stratum", "_draw", id, *others], "_stratum", "_rank", "_of")
    place = (F.col("_rank") + 0.5) / F.col("_of")
    placed = _number(ranked.withColumn("_place", place), ["_place", "_draw", "_stratum", id, *others], None, "_rank", "_of")
    shard = F.expr(f"_rank * {shards} div _of")
    return placed.withColumn("shard", shard.cast("int")).withColumn(
        "slot", F.expr(f"_rank - (shard * _of + {shards - 1}) div {shards}")).select(*rows.columns, "shard", "slot")


def write_shards(rows: DataFrame, assigned: DataFrame, path: str, id: str = "doc_id") -> None:
    """Write the whole rows (ids must be unique) as one folder per shard, in slot order within each file."""
    (rows.join(assigned.select(id, "shard", "slot"), id).repartitionByRange("shard", "slot")
     .sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path))


def _number(rows: DataFrame, order: list[str], group: str | None, rank: str, total: str) -> DataFrame:
    """Rank each row (from 0) in ``order`` within its group, which ``order`` must start with, and add the
    group's row count.  The sorted rows are checkpointed, so that partition numbers stay true to them."""
    checkpoint_root(rows.sparkSession)
    columns = [c for c in rows.columns if c not in (rank, total)]
    held = rows.select(*columns).orderBy(*order).checkpoint()
    at = F.monotonically_increasing_id()
    held = held.withColumns({"_part": F.shiftright(at, 33), "_at": at.bitwiseAND(F.lit((1 << 33) - 1)),
                             "_group": F.col(group) if group else F.lit("")})
    parts = held.groupBy("_group", "_part").agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"))
    earlier: Column = F.coalesce(F.sum("_rows").over(
        Window.partitionBy("_group").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select("_group", "_part", (earlier - F.col("_first")).alias("_shift"),
                         F.sum("_rows").over(Window.partitionBy("_group")).alias(total))
    return held.join(parts, ["_group", "_part"]).select(*columns, (F.col("_at") + F.col("_shift")).alias(rank), total)
