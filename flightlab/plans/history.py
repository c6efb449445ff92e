"""The flight history: all flight records received so far, each once, stored by year and month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlab.operators.sets import distinct_rows, row_hashes, rows_missing_from
from flightlab.plans.deliveries import read_flight_files
from flightlab.schema import FLIGHT_NAMES, FLIGHT_SCHEMA
from flightlab.session import new_work_dir, small_result, stored
from flightlab.sources.tables import read_flights
from flightlab.sources.versions import commit_part, parts_of, read_parts

MONTH = ["Year", "Month"]


def read_history(spark: SparkSession, history_dir: str) -> DataFrame:
    """The records of the last complete merge."""
    return read_parts(spark, history_dir, FLIGHT_SCHEMA)


def _add(spark: SparkSession, history_dir: str, rows: DataFrame) -> None:
    # Rebalancing gives each month few files, and splits months that are larger than a task.
    commit_part(spark, history_dir, lambda path: rows.hint("rebalance", *MONTH).write.partitionBy(*MONTH).parquet(path))


def merge_records(spark: SparkSession, records: DataFrame, history_dir: str) -> DataFrame:
    """Add the records that the history lacks, and account for every month of either.

    Returns ``held`` (records the history had), ``delivered`` (records received, repeats included), ``added`` and
    ``total`` per Year and Month.  Two records are the same when all columns are equal, null equal to null.  Readers see
    the old history until the merge is complete; a stopped merge can be repeated, and a repeated one adds nothing.  Only
    added records are written, and only months that were delivered are compared.
    """
    history, delivered = read_history(spark, history_dir), stored(records.select(*FLIGHT_NAMES), "delivered")
    rows = lambda name: F.count(F.lit(1)).alias(name)
    received = small_result(delivered.groupBy(*MONTH).agg(rows("delivered")))
    # As a struct, a month equals another whose year or number is null as well.
    again = F.struct(*MONTH).isin([F.struct(*(F.lit(r[c]).cast("int").alias(c) for c in MONTH)) for r in received.collect()])
    hashes = stored(row_hashes(delivered), "hashes")
    added = stored(rows_missing_from(distinct_rows(delivered, hashes), history.where(again), hashes), "added")
    counts = [history.groupBy(*MONTH).agg(rows("held")), received, added.groupBy(*MONTH).agg(rows("added"))]
    every = counts[0].unionByName(counts[1], True).unionByName(counts[2], True)
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).alias(c)
    report = small_result(every.groupBy(*MONTH).agg(total("held"), total("delivered"), total("added")).withColumn(
        "total", F.col("held") + F.col("added")))
    if added.take(1):
        _add(spark, history_dir, added)
    return report


def merge_deliveries(spark: SparkSession, tables_dir: str, history_dir: str | None = None) -> DataFrame:
    """Merge the delivered archives into the history, which starts as the flights table."""
    history_dir = history_dir or new_work_dir(spark, "history")
    if not parts_of(spark, history_dir):
        _add(spark, history_dir, distinct_rows(read_flights(spark, tables_dir)))
    return merge_records(spark, read_flight_files(spark, tables_dir), history_dir)
