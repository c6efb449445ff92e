"""A profile of all flight records that each delivery updates, without reading earlier records again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from flightlab.operators.deliveries import type_records
from flightlab.operators.sketches import merged_profile, partial_profiles
from flightlab.plans.deliveries import flight_records
from flightlab.schema import FLIGHT_NAMES, INT_COLUMNS, STRING_COLUMNS
from flightlab.session import new_work_dir, stored
from flightlab.sources.tables import read_archives, read_flights
from flightlab.sources.versions import commit_part, parts_of, read_parts

#: The source name of the flights held before any delivery; deliveries go by their archive's number.
HISTORY = "history"
_STORED = ("source string, column string, count long, nulls long, total long, variance double, min long, max long, "
           "values binary, ranks binary, turn int")


def add_profiles(spark: SparkSession, records: DataFrame, sources: DataFrame, store_dir: str) -> None:
    """Store the profile of each of ``sources`` (column ``source``), replacing earlier ones.

    ``records`` are flight records with their ``source``; a source without records has an empty profile, which replaces
    an earlier one too.  All profiles of a call become visible together.
    """
    found = stored(partial_profiles(records, "source", INT_COLUMNS, STRING_COLUMNS), "profiles")
    empty = sources.join(found.select("source").distinct(), "source", "left_anti").select("source")
    turn = len(parts_of(spark, store_dir)) + 1
    rows = found.unionByName(empty, allowMissingColumns=True).withColumn("turn", F.lit(turn))
    commit_part(spark, store_dir, rows.write.parquet)


def read_profile(spark: SparkSession, store_dir: str) -> DataFrame:
    """The profile of the records of all sources, in the order of the flight columns."""
    profiles = read_parts(spark, store_dir, DataType.fromDDL(_STORED))
    newest = profiles.groupBy("source").agg(F.max("turn").alias("turn"))
    current = profiles.join(newest, ["source", "turn"]).where(F.col("column").isNotNull())
    order = F.array_position(F.array(*[F.lit(c) for c in FLIGHT_NAMES]), F.col("column"))
    return merged_profile(current).orderBy(order)


def profile_deliveries(spark: SparkSession, archives: DataFrame, store_dir: str) -> None:
    """Store the profile of each archive's flight records."""
    # Names of archives may repeat; their numbers do not.
    numbered = archives.select("archive_id", F.col("archive_id").cast("string").alias("archive_name"), "content")
    records = type_records(flight_records(numbered), keep=["archive_name"]).withColumnRenamed("archive_name", "source")
    add_profiles(spark, records, numbered.select(F.col("archive_name").alias("source")), store_dir)


def update_profile(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Profile the delivered archives, and the flights table if the store is new; return the profile of all records."""
    store_dir = store_dir or new_work_dir(spark, "profiles")
    if not parts_of(spark, store_dir):
        held = read_flights(spark, tables_dir).withColumn("source", F.lit(HISTORY))
        add_profiles(spark, held, spark.createDataFrame([(HISTORY,)], "source string"), store_dir)
    profile_deliveries(spark, read_archives(spark, tables_dir), store_dir)
    return read_profile(spark, store_dir)
