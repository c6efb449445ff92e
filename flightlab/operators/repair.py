"""Filling missing flight measures that follow from a record's other values or from its route."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlab.schema import FLIGHT_NAMES

ROUTE = ["Origin", "Dest"]
#: Measures that a repair may fill.
REPAIRED = ["ActualElapsedTime", "TaxiOut", "AirTime", "TaxiIn", "ArrDelay", "DepDelay", "CRSElapsedTime", "Distance", "DepTime", "ArrTime"]


def _fill(df: DataFrame, where: Column, values: dict[str, Column]) -> DataFrame:
    """Replace nulls of flown flights by the given values, all taken from the rows as they are."""
    return df.withColumns({c: F.when(where & F.col(c).isNull(), v).otherwise(F.col(c)).cast("int") for c, v in values.items()})


def _clock(scheduled: str, delay: str) -> Column:
    """The hhmm time ``delay`` minutes after a scheduled one, on a 24-hour clock."""
    planned = F.col(scheduled)
    minute = F.pmod(F.floor(planned / 100) * 60 + planned % 100 + F.col(delay), F.lit(1440))
    return F.floor(minute / 60) * 100 + minute % 60


def usual_distances(flights: DataFrame) -> DataFrame:
    """The most frequent positive Distance of each route, ties to the smaller."""
    counts = flights.where((F.col("Distance") > 0) & F.col("Origin").isNotNull() & F.col("Dest").isNotNull()).groupBy(*ROUTE, "Distance").count()
    return counts.groupBy(*ROUTE).agg(F.min(F.struct(-F.col("count"), "Distance"))["Distance"].alias("usual"))


def repair_flights(flights: DataFrame) -> DataFrame:
    """The flights with every null filled that follows from other values, and ``filled``, the number of those nulls.

    Elapsed time is the sum of taxi and air times, and the arrival delay is the departure delay plus the elapsed minutes
    over schedule; each of the two gives its only missing term (the first one goes first).  Clock times follow from
    schedule and delay, and a missing distance is the usual one of the route.  Present values never change; cancelled
    and diverted flights stay as they are.

    Only flights that lack a distance are joined with the routes, so the others are not shuffled.
    """
    flown = ~F.coalesce((F.col("Cancelled") == 1) | (F.col("Diverted") == 1), F.lit(False))
    before = sum((F.col(c).isNull().cast("int") for c in REPAIRED), F.lit(0))
    rows = flights.select(*FLIGHT_NAMES, before.alias("missing"))
    lacking = flown & F.col("Distance").isNull() & F.col("Origin").isNotNull() & F.col("Dest").isNotNull()
    found = rows.where(lacking).join(usual_distances(flights), ROUTE, "left").withColumn("Distance", F.col("usual")).drop("usual")
    rows = rows.where(~lacking).unionByName(found)

    elapsed, taxi_out, air, taxi_in = (F.col(c) for c in ["ActualElapsedTime", "TaxiOut", "AirTime", "TaxiIn"])
    arrival, departure, planned = (F.col(c) for c in ["ArrDelay", "DepDelay", "CRSElapsedTime"])
    # The two rules share the elapsed time alone: once it is filled, each gives its other terms.
    rows = _fill(rows, flown, {"ActualElapsedTime": F.coalesce(taxi_out + air + taxi_in, arrival - departure + planned)})
    rows = _fill(rows, flown, {
        "TaxiOut": elapsed - air - taxi_in, "AirTime": elapsed - taxi_out - taxi_in, "TaxiIn": elapsed - taxi_out - air,
        "ArrDelay": departure + elapsed - planned, "DepDelay": arrival - elapsed + planned, "CRSElapsedTime": departure + elapsed - arrival})
    rows = _fill(rows, flown, {"DepTime": _clock("CRSDepTime", "DepDelay"), "ArrTime": _clock("CRSArrTime", "ArrDelay")})
    return rows.select(*FLIGHT_NAMES, (F.col("missing") - before).cast("int").alias("filled"))
