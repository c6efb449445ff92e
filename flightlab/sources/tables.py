"""Readers for the Parquet tables the jobs start from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightlab.schema import FLIGHT_NAMES
from flightlab.session import share_package


def table_path(tables_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` in ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a folder of tables by its name.  The executors get this package too, as jobs pass the
    rows through its Python functions."""
    share_package(spark)
    return spark.read.parquet(table_path(tables_dir, name))


def read_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw flight records, in the 29-column standard order."""
    return read_table(spark, tables_dir, "flights").select(*FLIGHT_NAMES)


def read_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered ZIP archives: archive_id, archive_name, content."""
    return read_table(spark, tables_dir, "archives")


def read_airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The airport reference list."""
    return read_table(spark, tables_dir, "airports")


def read_carriers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The carrier reference list."""
    return read_table(spark, tables_dir, "carriers")
