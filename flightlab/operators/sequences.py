"""Ordered sequences of flights: each row beside the row before it.

``previous_row`` is a lag over a global order that never gathers one key's
rows in one task.  The rows are range-partitioned and sorted by the order
(Spark samples the sort keys, so a key holding a third of all rows is split
over many ranges by its later order columns).  The sorted, numbered rows
are checkpointed to the shared folder, so partition ids and positions are
fixed even if a task is re-run.  Each checkpointed partition is then read
in order and shifted by one row (Arrow column slices, no shuffle); the
first row of each partition takes the last row of the nearest earlier
non-empty partition from a table of one row per partition, a size bounded
by the partition count.

``rotation_summary`` uses it to follow each aircraft through a day: which
flights are turns of the same registration, whether the aircraft continued
from where it landed, how long it stood on the ground, and whether a late
inbound flight was followed by a late departure.
"""

from __future__ import annotations

import sys
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightlab.session import checkpoint_root

# The per-task shift travels with each job by value, so executors need
# PySpark and PyArrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROTATION_DAY = ["TailNum", "Year", "Month", "DayofMonth"]
ROTATION_ORDER = ["DepTime", "ArrTime", "Origin", "Dest", "ArrDelay", "DepDelay"]


def previous_row(df: DataFrame, order: list[str], carry: list[str], prefix: str = "prev_") -> DataFrame:
    """Every row of ``df`` with the ``carry`` columns of the row just before it in ascending
    ``order`` (nulls first), as ``prefix + name`` columns; null for the very first row.

    Rows equal in every ``order`` column are placed in an arbitrary order, so
    ``order`` should cover every column whose value the caller reads.
    """
    checkpoint_root(df.sparkSession)
    ranked = (df.orderBy(*order)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    row = F.struct(*[F.col(c).alias(c) for c in carry])
    schema = T.StructType(ranked.schema.fields
                          + [T.StructField(prefix + c, ranked.schema[c].dataType, True) for c in carry]
                          + [T.StructField("_has_prev", T.BooleanType(), False)])
    within = ranked.mapInArrow(_shift_within_partition(carry, prefix), schema)
    # One row per non-empty partition: its last row, and the last row of the partition before it.
    # The last positions are a hash aggregate (one partial row per task); the rows themselves are
    # picked out with a broadcast join against that table of partition-count size.
    ends = ranked.groupBy("_part").agg(F.max("_pos").alias("_pos"))
    last = ranked.join(F.broadcast(ends), ["_part", "_pos"]).select("_part", row.alias("_last"))
    carried = last.select("_part", F.lag("_last").over(Window.orderBy("_part")).alias("_carry"))
    joined = within.join(F.broadcast(carried), "_part", "left")
    return joined.select(*df.columns, *[F.when(F.col("_has_prev"), F.col(prefix + c))
                                        .otherwise(F.col("_carry")[c]).alias(prefix + c) for c in carry])


def _shift_within_partition(carry: list[str], prefix: str):
    """A per-partition function: each row beside the ``carry`` columns of the row before it in the
    partition's order, and whether there was one (false for the partition's first row)."""
    def shift(batches):
        last = None
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            shifted = []
            for name in carry:
                col = batch.column(name)
                head = last.column(name) if last is not None else pa.nulls(1, col.type)
                shifted.append(pa.concat_arrays([head, col.slice(0, n - 1)]))
            flags = np.ones(n, dtype=bool)
            flags[0] = last is not None
            has_prev = pa.array(flags)
            last = batch.select(carry).slice(n - 1, 1)
            yield pa.RecordBatch.from_arrays(list(batch.columns) + shifted + [has_prev],
                                             names=batch.schema.names + [prefix + c for c in carry] + ["_has_prev"])
    return shift


def minutes_of_day(hhmm: Column) -> Column:
    """Minutes since midnight of an hhmm clock value: hh * 60 + mm."""
    return hhmm - 40 * F.floor(hhmm / 100)


def _count(flag: Column, weight: Column | None = None) -> Column:
    value = F.lit(1) if weight is None else weight
    return F.sum(F.when(flag, value).otherwise(0)).cast("bigint")


def rotation_summary(flights: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Same-day aircraft turns per origin airport.

    A flight is a *turn* when the same registration flew earlier the same day
    (the previous flight in departure order).  A turn is *connected* when
    that flight landed at this origin, else *broken*.  For connected turns:
    ground minutes between the inbound arrival and this departure (clock
    times; negative gaps are left out of the mean), inbound flights that
    arrived late, and of those the turns that also departed late.

    Identical flights are counted once with their number of copies before
    anything is sorted: the first copy follows the flight before it, each
    further copy follows an identical copy.
    """
    group = group or ["Origin"]
    used = ROTATION_DAY + ROTATION_ORDER
    distinct = flights.groupBy(*used).agg(F.count(F.lit(1)).alias("copies"))
    seq = previous_row(distinct, used, ROTATION_DAY + ["Dest", "ArrTime", "ArrDelay"])

    same_day = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"prev_{k}")) for k in ROTATION_DAY])
    extra = F.col("copies") - 1
    dep = minutes_of_day(F.col("DepTime"))
    late_out = F.coalesce(F.col("DepDelay") > 0, F.lit(False))

    # The first copy and its inbound flight.
    turn = same_day
    connected = turn & F.coalesce(F.col("prev_Dest") == F.col("Origin"), F.lit(False))
    ground = dep - minutes_of_day(F.col("prev_ArrTime"))
    timed = connected & (ground >= 0)
    late_in = connected & F.coalesce(F.col("prev_ArrDelay") > 0, F.lit(False))
    # Further copies: the inbound flight is an identical copy.
    self_connected = F.coalesce(F.col("Dest") == F.col("Origin"), F.lit(False))
    self_ground = dep - minutes_of_day(F.col("ArrTime"))
    self_timed = self_connected & (self_ground >= 0)
    self_late_in = self_connected & F.coalesce(F.col("ArrDelay") > 0, F.lit(False))

    sums = seq.groupBy(*group).agg(
        F.sum("copies").cast("bigint").alias("flights"),
        (_count(turn) + F.sum(extra)).cast("bigint").alias("turns"),
        (_count(connected) + _count(self_connected, extra)).alias("connected_turns"),
        (F.sum(F.when(timed, ground).otherwise(0)) + F.sum(F.when(self_timed, self_ground * extra).otherwise(0)))
        .alias("_ground_sum"),
        (_count(timed) + _count(self_timed, extra)).alias("_ground_n"),
        (_count(late_in) + _count(self_late_in, extra)).alias("late_inbound_turns"),
        (_count(late_in & late_out) + _count(self_late_in & late_out, extra)).alias("propagated_turns"),
    )
    return sums.select(
        *group, "flights", "turns", "connected_turns",
        (F.col("turns") - F.col("connected_turns")).alias("broken_turns"),
        F.when(F.col("_ground_n") > 0, F.col("_ground_sum") / F.col("_ground_n")).alias("mean_ground_minutes"),
        "late_inbound_turns", "propagated_turns",
        F.when(F.col("late_inbound_turns") > 0, F.col("propagated_turns") / F.col("late_inbound_turns"))
        .alias("propagation_rate"),
    )
