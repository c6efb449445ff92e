"""Delivery jobs: from ZIP archives to member lines, flight records and reports.

The members used as flight files are those ``select_flight_files`` keeps:
per archive, file names sorted by their bytes, up to (not including) the
stop name ``airport.csv``.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from flightlab.operators import cleaning
from flightlab.operators import deliveries as ops
from flightlab.schema import FLIGHT_NAMES, FLIGHT_SCHEMA, cleaned_schema
from flightlab.session import new_work_dir, small_result, stored
from flightlab.sources import archives as zips
from flightlab.sources.extraction import extract_contents
from flightlab.sources.files import publish_csv, read_csv
from flightlab.sources.tables import read_archives, read_flights
from flightlab.sources.versions import commit_part, parts_of, publish, read_parts

STOP_NAME = "airport.csv"
#: Where a record came from and its field counts, for reports.
PROVENANCE = ["archive_name", "member", "line_no", "fields", "expected"]
#: What names an archive; names alone may repeat.
ARCHIVES = StructType([StructField("archive_id", LongType()), StructField("archive_name", StringType())])


def _chosen(archives: DataFrame) -> DataFrame:
    return zips.select_members(zips.list_members(archives), STOP_NAME)


def unpack_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of every file member of every archive, as Latin-1 text."""
    return zips.member_lines(read_archives(spark, tables_dir))


def select_flight_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per archive, the file members sorted before the stop name, with their sizes."""
    return _chosen(read_archives(spark, tables_dir))


def extract_archives(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every file member of every archive as a file under ``out_dir``, with its length and digest."""
    return extract_contents(read_archives(spark, tables_dir), out_dir or new_work_dir(spark, "extracted"))


def flight_records(archives: DataFrame) -> DataFrame:
    """Raw text records of the selected members, aligned to the standard columns by header name.

    The members are chosen while each archive's directory is read, in the
    same pass that cuts out their compressed bytes.
    """
    return zips.member_records(archives, stop_name=STOP_NAME)


def read_flight_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed flight records of the selected yearly files, with their provenance."""
    return ops.type_records(flight_records(read_archives(spark, tables_dir)))


def malformed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record lines of the selected files whose field count differs from their header's."""
    return ops.malformed_lines(flight_records(read_archives(spark, tables_dir)))


def header_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Selected files whose header differs from the standard layout."""
    archives = read_archives(spark, tables_dir)
    return ops.header_drift(zips.member_headers(archives, stop_name=STOP_NAME))


def resent_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Selected members whose uncompressed bytes repeat an earlier member's; each is unpacked once."""
    archives = read_archives(spark, tables_dir)
    return ops.resent(stored(zips.member_digests(archives, stop_name=STOP_NAME), "member-digests"))


def _profile(records: DataFrame) -> DataFrame:
    # The profile reads the parsed records several times (histograms, text counts, nulls):
    # parse once, keep them for the profile, and release them once the 29 rows are computed.
    kept = records.select(*FLIGHT_NAMES).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return small_result(ops.profile_columns(kept))
    finally:
        kept.unpersist()


def profile_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column profile of the combined yearly files (the 29 flight columns)."""
    return _profile(read_flight_files(spark, tables_dir))


def append_deliveries(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The flights table followed by every delivered record, aligned by column name.

    The combined table takes the name ``out_dir`` once it is complete.
    """
    out_dir = out_dir or new_work_dir(spark, "combined-flights")
    combined = ops.append_by_name(read_flights(spark, tables_dir), read_flight_files(spark, tables_dir).select(*FLIGHT_NAMES))
    publish(spark, out_dir, combined.write.parquet)
    return spark.read.schema(FLIGHT_SCHEMA).parquet(out_dir)


def ingest_raw(spark: SparkSession, archives: DataFrame, raw_dir: str) -> DataFrame:
    """Parse every archive not yet in ``raw_dir`` and add its records, in the flights layout.

    Each run adds one part: the records, the malformed lines and the archives they came from.  It belongs to the table
    once it is complete, so a stopped run can simply be started again: no archive's rows are lost or doubled.
    """
    done = read_parts(spark, raw_dir, ARCHIVES, "archives")
    todo = archives.join(done, ["archive_id", "archive_name"], "left_anti")
    if not parts_of(spark, raw_dir) or todo.select("archive_id").take(1):
        records = ops.type_records(flight_records(todo), keep=PROVENANCE).persist(StorageLevel.DISK_ONLY)

        def write(part: str) -> None:
            records.select(*FLIGHT_NAMES).write.parquet(f"{part}/records")
            ops.malformed_lines(records).write.parquet(f"{part}/malformed_lines")
            todo.select(*ARCHIVES.names).write.parquet(f"{part}/archives")

        try:
            commit_part(spark, raw_dir, write)
        finally:
            records.unpersist()
    return read_parts(spark, raw_dir, FLIGHT_SCHEMA, "records")


def ingest_archives(spark: SparkSession, tables_dir: str, job_dir: str | None = None,
                    csv_out: str | None = None) -> DataFrame:
    """The whole delivery job: archives → combined raw records → cleaned CSV, plus reports.

    ``job_dir`` holds the resumable raw table with the malformed lines and, per run, a new ``reports-*`` folder with the
    header-drift report; the cleaned rows go to ``csv_out`` as CSV with a header, which must not exist yet and appears
    once it is complete.  A job stopped at any point can be started again with the same arguments; archives already
    ingested are not parsed again.
    """
    job_dir = job_dir or new_work_dir(spark, "ingest")
    csv_out = csv_out or new_work_dir(spark, "ingest-cleaned")
    archives = read_archives(spark, tables_dir)
    raw = ingest_raw(spark, archives, f"{job_dir}/raw")
    report_dir = f"{job_dir}/reports-{uuid.uuid4().hex[:12]}"
    ops.header_drift(zips.member_headers(archives, stop_name=STOP_NAME)).write.parquet(f"{report_dir}/header_drift")
    publish_csv(cleaning.clean_flights(raw), csv_out)
    return read_csv(spark, csv_out, schema=cleaned_schema())


def read_flight_csv_folder(spark: SparkSession, folder: str, stop_name: str | None = STOP_NAME) -> DataFrame:
    """Typed flight records of the yearly CSV files in a folder (files sorting before
    ``stop_name`` when it is present), aligned by header name, with their provenance."""
    chosen = zips.list_files(spark, folder, "*.csv", stop_name)
    return ops.type_records(zips.csv_file_records(spark, folder, "*.csv", chosen))


def profile_csv_folder(spark: SparkSession, folder: str, stop_name: str | None = STOP_NAME) -> DataFrame:
    """Column profile of the yearly CSV files in a folder, as ``profile_files`` does for archives."""
    return _profile(read_flight_csv_folder(spark, folder, stop_name))
