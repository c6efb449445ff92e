"""Checks and labels against the airport and carrier reference lists.

Flights are aggregated to one row per code before any join, so the joins
pair two small tables (codes seen against codes listed).  Spark's adaptive
execution turns them into broadcast joins from measured sizes; nothing is
broadcast on an assumed size.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# (kind, flights column, reference table key) of each code check.
CODE_CHECKS = [("carrier", "UniqueCarrier", "carriers"), ("origin", "Origin", "airports"), ("dest", "Dest", "airports")]


def code_reference_check(flights: DataFrame, airports: DataFrame, carriers: DataFrame) -> DataFrame:
    """Codes used in flights that the reference lists lack, with their row counts."""
    codes = {"carriers": carriers.select(F.col("code")), "airports": airports.select(F.col("iata").alias("code"))}
    listed = reduce(DataFrame.unionAll, [codes[table].select(F.lit(kind).alias("kind"), "code") for kind, _, table in CODE_CHECKS])
    # One pass over flights: unpivot the three code roles, then count per (kind, code).
    roles = F.explode(F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(col).alias("code"))
                                for kind, col, _ in CODE_CHECKS]))
    counts = (flights.select(roles.alias("r")).select("r.kind", "r.code")
              .filter(F.col("code").isNotNull())
              .groupBy("kind", "code").agg(F.count(F.lit(1)).alias("flights")))
    return counts.join(listed, ["kind", "code"], "left_anti")


def carrier_summary_named(clean: DataFrame, carriers: DataFrame) -> DataFrame:
    """Flights and delay rate per carrier, with the listed carrier name (trimmed)."""
    per_carrier = clean.groupBy("UniqueCarrier").agg(
        F.count(F.lit(1)).alias("flights"),
        F.avg(F.col("Delayed").cast("double")).alias("delay_rate"),
    )
    names = carriers.select(F.col("code"), F.trim(F.col("description")).alias("description"))
    joined = per_carrier.join(names, per_carrier["UniqueCarrier"] == names["code"], "left")
    return joined.select("UniqueCarrier", "description", "flights", "delay_rate")


def airport_traffic_named(clean: DataFrame, airports: DataFrame) -> DataFrame:
    """Departures and arrivals per airport code, with listed name, city and state."""
    ends = F.explode(F.array(
        F.struct(F.col("Origin").alias("iata"), F.lit(1).alias("dep"), F.lit(0).alias("arr")),
        F.struct(F.col("Dest").alias("iata"), F.lit(0).alias("dep"), F.lit(1).alias("arr")),
    ))
    traffic = (clean.select(ends.alias("e")).select("e.*")
               .filter(F.col("iata").isNotNull())
               .groupBy("iata").agg(F.sum("dep").cast("bigint").alias("departures"),
                                    F.sum("arr").cast("bigint").alias("arrivals")))
    listed = airports.select(F.col("iata").alias("code"), F.trim(F.col("airport")).alias("airport"),
                             "city", "state")
    joined = traffic.join(listed, traffic["iata"] == listed["code"], "left")
    return joined.select("iata", "airport", "city", "state", "departures", "arrivals")
