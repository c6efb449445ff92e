"""Streaming jobs run to completion over the current tables.

Each job reads its table as a file stream (by default the table itself; a
landing folder of arriving Parquet files works the same), processes every
available file with checkpointed progress, and returns the job's output
table.  Passing the same ``work_dir`` again resumes a stopped run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightlab.session import new_work_dir
from flightlab.sources.tables import table_path
from flightlab.streaming import archives as archive_stream
from flightlab.streaming import flights as flight_stream


def _source(tables_dir: str, name: str, source: str | None) -> str:
    return source or table_path(tables_dir, name)


def stream_clean_flights(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                         source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Clean arriving flight records; cleaned rows go to ``work_dir/clean``, rejects to
    ``work_dir/quarantine``.  Returns the cleaned rows."""
    work_dir = work_dir or new_work_dir(spark, "stream-clean")
    stream = flight_stream.read_stream(spark, _source(tables_dir, "flights", source),
                                       max_files_per_trigger=max_files_per_trigger)
    flight_stream.clean_stream(stream, f"{work_dir}/clean", f"{work_dir}/quarantine", f"{work_dir}/checkpoints")
    return spark.read.parquet(f"{work_dir}/clean")


def _running(spark: SparkSession, tables_dir: str, build, name: str, work_dir: str | None,
             source: str | None, max_files_per_trigger: int | None) -> DataFrame:
    work_dir = work_dir or new_work_dir(spark, name)
    stream = flight_stream.read_stream(spark, _source(tables_dir, "flights", source),
                                       max_files_per_trigger=max_files_per_trigger)
    flight_stream.publish_snapshots(build(stream), f"{work_dir}/snapshots", f"{work_dir}/checkpoint")
    return flight_stream.latest_snapshot(spark, f"{work_dir}/snapshots")


def stream_year_month_counts(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                             source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running cleaned-flight counts per year and month; returns the latest published counts."""
    return _running(spark, tables_dir, flight_stream.year_month_counts, "stream-year-month", work_dir, source,
                    max_files_per_trigger)


def stream_delay_rate_by_carrier(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                                 source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running flights, delayed flights and delay rates per carrier; returns the latest rows."""
    return _running(spark, tables_dir, flight_stream.delay_rate_by_carrier, "stream-carrier", work_dir, source,
                    max_files_per_trigger)


def stream_cancellations_by_year(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                                 source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running scheduled, cancelled and diverted counts per year over raw records."""
    return _running(spark, tables_dir, flight_stream.cancellations_by_year, "stream-cancellations", work_dir,
                    source, max_files_per_trigger)


def stream_unpack_archives(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                           source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Expand arriving archives into member lines; returns all lines written so far."""
    work_dir = work_dir or new_work_dir(spark, "stream-unpack")
    stream = archive_stream.read_archive_stream(spark, _source(tables_dir, "archives", source), max_files_per_trigger)
    archive_stream.unpack_stream(stream, f"{work_dir}/lines", f"{work_dir}/checkpoint")
    return spark.read.parquet(f"{work_dir}/lines")


def stream_delay_propagation(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                             source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running late-aircraft share of delay minutes per origin and scheduled departure hour."""
    return _running(spark, tables_dir, flight_stream.delay_propagation, "stream-propagation", work_dir, source,
                    max_files_per_trigger)
