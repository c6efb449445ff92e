"""Expanding ZIP archives as they arrive, as a restartable stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from flightlab.sources import archives as zips
from flightlab.streaming.flights import _run, read_stream

ARCHIVE_SCHEMA = T.StructType([
    T.StructField("archive_id", T.LongType()),
    T.StructField("archive_name", T.StringType()),
    T.StructField("content", T.BinaryType()),
])


def read_archive_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of archive rows (archive_id, archive_name, content) from Parquet files."""
    return read_stream(spark, path, ARCHIVE_SCHEMA, max_files_per_trigger)


def unpack_stream(stream: DataFrame, out_dir: str, checkpoint_dir: str, once: bool = True):
    """Append the member lines of each arriving archive to ``out_dir`` (exactly once per archive)."""
    lines = zips.member_lines(stream)
    writer = (lines.writeStream.format("parquet").option("path", out_dir)
              .option("checkpointLocation", checkpoint_dir).outputMode("append"))
    return _run(writer, once)
