"""Distances between two sets of rows, column by column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlab.operators.profiling import histogram
from flightlab.operators.stats import running_totals
from flightlab.session import stored


def _shares(held: DataFrame, delivered: DataFrame, columns: list[str], dtype: str) -> DataFrame:
    """How often each value of each column occurs on either side (``h``, ``d``)."""
    sides = [histogram(df, columns, dtype).select("column", "value", F.col("cnt").alias(own), F.lit(0).cast("long").alias(other))
             for df, own, other in ((held, "h", "d"), (delivered, "d", "h"))]
    counts = sides[0].unionByName(sides[1]).groupBy("column", "value").agg(F.sum("h").alias("h"), F.sum("d").alias("d"))
    return stored(counts, "value-counts")


def input_drift(held: DataFrame, delivered: DataFrame, codes: list[str], numbers: list[str]) -> DataFrame:
    """(``input``, ``distance``, ``unseen_rate``) per column.

    The distance is the total variation for codes (half the sum of the differences between the shares of each value, null
    being one) and the Kolmogorov-Smirnov distance for numbers (the largest difference between the shares of rows up to
    any value).  ``unseen_rate`` is the share of delivered rows whose value no held row has.  Both are null when either
    side has no rows.  Rows are counted by value first; the running shares are a distributed prefix sum.
    """
    both = F.when((F.col("all_h") > 0) & (F.col("all_d") > 0), True)
    unseen = F.sum(F.when(F.col("h") == 0, F.col("d")).otherwise(0)) / F.first("all_d")

    def measured(rows: DataFrame, difference, combine) -> DataFrame:
        some = rows.where(both).groupBy("column").agg(combine(F.abs(difference)).alias("distance"), unseen.alias("unseen_rate"))
        return rows.select("column").distinct().join(some, "column", "left")

    parts = []
    if codes:
        counts = _shares(held, delivered, codes, "string")
        totals = counts.groupBy("column").agg(F.sum("h").alias("all_h"), F.sum("d").alias("all_d"))
        parts.append(measured(counts.join(totals, "column"), F.col("h") / F.col("all_h") - F.col("d") / F.col("all_d"), lambda x: F.sum(x) / 2))
    if numbers:
        # Nulls come first in order, like a value below all others.
        counts = _shares(held, delivered, numbers, "double")
        totals = running_totals(counts, "value", ["h", "d"], descending=False, by=["column"])
        totals = totals.withColumnsRenamed({"h_total": "all_h", "d_total": "all_d"})
        parts.append(measured(totals, F.col("h_running") / F.col("all_h") - F.col("d_running") / F.col("all_d"), F.max))
    found = parts[0].unionByName(parts[1]) if len(parts) > 1 else parts[0]
    return found.select(F.col("column").alias("input"), "distance", "unseen_rate")
