"""Connections between flights of one carrier at an airport: which were possible and which were missed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlab.operators.sets import distinct_rows
from flightlab.session import stored

#: Fewest and most scheduled minutes between arrival and departure.
SHORTEST, LONGEST = 30, 180


def _minutes(hhmm: str) -> Column:
    return F.floor(F.col(hhmm) / 100) * 60 + F.col(hhmm) % 100


def scheduled(flights: DataFrame) -> DataFrame:
    """Adds ``leaves`` and ``lands``, the scheduled local minutes since 1970; rows of impossible dates go.

    The record's date is the departure's.  The arrival is on the date that brings it nearest to the departure plus the
    scheduled duration, the earlier one if two are as near.
    """
    month = F.when(F.col("Month").between(1, 12) & F.col("Year").between(1, 9999), F.make_date("Year", "Month", F.lit(1)))
    real = F.col("DayofMonth").between(1, F.dayofmonth(F.last_day(month)))
    midnight = (F.unix_date(month) + F.col("DayofMonth") - 1).cast("long") * 1440
    leaves = midnight + _minutes("CRSDepTime")
    early = midnight + _minutes("CRSArrTime")
    days = F.floor((leaves + F.col("CRSElapsedTime") - early + 719) / 1440)
    return flights.where(real).withColumns({"leaves": leaves, "lands": early + days * 1440})


def missed_connections(flights: DataFrame) -> DataFrame:
    """Per airport and carrier: ``connections``, how many of them were ``cancelled`` and how many ``missed``.

    A connection is a flight that lands and another of the same carrier that is scheduled to leave there 30 to 180
    minutes later.  It is cancelled if either flight was cancelled or the first diverted, and missed if the delays left
    less than 30 minutes.  Equal records count once; those without airports or scheduled duration are left out.

    Departures with the same times are counted before arrivals meet them.  They meet by airport, carrier and a stretch of
    time as long as a connection can take, so a hub is spread over many tasks, and pairs are summed where they arise.
    """
    width = LONGEST - SHORTEST + 1
    usable = flights.where("Origin is not null and Dest is not null and CRSElapsedTime is not null")
    rows = stored(scheduled(distinct_rows(usable)).select(
        "UniqueCarrier", "Origin", "Dest", "leaves", "lands", (F.col("lands") + F.coalesce("ArrDelay", F.lit(0))).alias("landed"),
        (F.col("leaves") + F.coalesce("DepDelay", F.lit(0))).alias("left"), (F.col("Cancelled") == 1).alias("dropped"),
        ((F.col("Cancelled") == 1) | (F.col("Diverted") == 1)).alias("lost")), "scheduled")
    first, last = (F.floor((F.col("lands") + n) / width) for n in (SHORTEST, LONGEST))
    gap = F.col("leaves") - F.col("lands")
    # A flight that returns to its airport "before" it left is no connection to itself, so it brings its own departure along.
    own = F.when((F.col("Origin") == F.col("Dest")) & gap.between(SHORTEST, LONGEST), F.struct("leaves", "left", "dropped")).alias("own")
    arriving = rows.select(F.col("Dest").alias("airport"), "UniqueCarrier", "lands", "landed", "lost", own,
                           F.explode(F.sequence(first, last)).alias("stretch"))
    leaving = rows.groupBy(F.col("Origin").alias("airport"), "UniqueCarrier", "leaves", "left", "dropped").agg(
        F.count(F.lit(1)).alias("m")).withColumn("stretch", F.floor(F.col("leaves") / width))
    itself = (F.col("own.leaves") == F.col("leaves")) & (F.col("own.left") == F.col("left")) & F.col("own.dropped").eqNullSafe(F.col("dropped"))
    pairs = arriving.join(leaving, ["airport", "UniqueCarrier", "stretch"]).where(gap.between(SHORTEST, LONGEST)).select(
        "airport", "UniqueCarrier", (F.col("m") - F.when(itself, 1).otherwise(0)).alias("n"),
        (F.col("lost") | F.col("dropped")).alias("off"), (F.col("left") - F.col("landed") < SHORTEST).alias("late"))
    count = lambda test: F.coalesce(F.sum(F.when(test, F.col("n"))), F.lit(0))
    return pairs.groupBy("airport", "UniqueCarrier").agg(
        F.sum("n").alias("connections"), count(F.col("off")).alias("cancelled"),
        count(~F.col("off") & F.col("late")).alias("missed")).where("connections > 0")
