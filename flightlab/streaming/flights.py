"""Structured Streaming jobs over flight records arriving as Parquet files.

Rows are cleaned with the same column expressions as the batch jobs.
Progress lives in a checkpoint folder per query, so a stopped job started
again with the same folders resumes where it stopped:

* row outputs (cleaned rows, quarantined rejects) use the file sink, whose
  commit log makes every micro-batch land exactly once;
* running counts are stateful aggregations without a watermark (a late row
  still adds to its own group, however late).  Their state is one row per
  group (year and month, carrier, year), so it stays small.  After each
  micro-batch the complete current result is published as a snapshot
  folder named by the batch id; the highest id is the current table.
  Nothing already written is removed or rewritten.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlab.functions.columns import hour_of_hhmm
from flightlab.operators import aggregates as agg
from flightlab.operators import cleaning
from flightlab.schema import FLIGHT_SCHEMA


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def read_stream(spark: SparkSession, path: str, schema=FLIGHT_SCHEMA, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet stream over a folder of arriving files (or over one file)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, path):
        parent, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("basePath", parent).parquet(f"{parent}/{name[:-1]}[{name[-1]}]")
    return reader.parquet(path)


def _run(writer, once: bool):
    query = (writer.trigger(availableNow=True) if once else writer).start()
    if once:
        query.awaitTermination()
    return query


def clean_stream(stream: DataFrame, out_dir: str, quarantine_dir: str, checkpoint_dir: str,
                 once: bool = True):
    """Append cleaned rows to ``out_dir`` and rejects, with their reason, to ``quarantine_dir``."""
    kept = cleaning.clean_flights(stream)
    rejected = cleaning.clean_rejects(stream)
    q1 = _run(kept.writeStream.format("parquet").option("path", out_dir)
              .option("checkpointLocation", f"{checkpoint_dir}/clean").outputMode("append"), once)
    q2 = _run(rejected.writeStream.format("parquet").option("path", quarantine_dir)
              .option("checkpointLocation", f"{checkpoint_dir}/quarantine").outputMode("append"), once)
    return q1, q2


def publish_snapshots(result: DataFrame, out_dir: str, checkpoint_dir: str, once: bool = True):
    """Keep ``result`` (a streaming aggregation) up to date; after each micro-batch write the
    complete result to ``out_dir/batch_id=<n>/attempt=<id>``.

    A micro-batch replayed after a failure writes a new attempt next to any
    earlier one instead of replacing it; all complete attempts of a batch
    hold the same rows, and readers take one of them.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.parquet(f"{out_dir}/batch_id={batch_id}/attempt=a{uuid.uuid4().hex}")

    writer = (result.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint_dir))
    return _run(writer, once)


def latest_snapshot(spark: SparkSession, out_dir: str) -> DataFrame:
    """The most recently published complete result: a finished attempt of the highest batch id that
    has one.  Attempts without Spark's success marker were interrupted and do not count.  Only the chosen
    folder is read; the search lists folder names."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(out_dir)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    batches = [s.getPath() for s in fs.listStatus(root) if s.getPath().getName().startswith("batch_id=")]
    for batch in sorted(batches, key=lambda p: int(p.getName().split("=")[1]), reverse=True):
        for attempt in sorted(s.getPath().toString() for s in fs.listStatus(batch)):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{attempt}/_SUCCESS")):
                return spark.read.parquet(attempt)
    raise FileNotFoundError(f"no finished snapshot in {out_dir}")


def year_month_counts(stream: DataFrame) -> DataFrame:
    """Running cleaned flights per (Year, Month)."""
    return agg.count_by(cleaning.clean_flights(stream), ["Year", "Month"], sort=False)


def delay_rate_by_carrier(stream: DataFrame) -> DataFrame:
    """Running flights, delayed flights, delay rate and mean arrival delay per carrier."""
    return agg.delay_rate_by(cleaning.clean_flights(stream), "UniqueCarrier")


def cancellations_by_year(stream: DataFrame) -> DataFrame:
    """Running scheduled, cancelled and diverted flights per year over raw records."""
    return agg.cancellations_by_year(stream)


def delay_propagation(stream: DataFrame) -> DataFrame:
    """Running delay-cause minutes and late-aircraft share per origin and scheduled departure hour."""
    return agg.late_aircraft_share_by(cleaning.clean_flights(stream),
                                      ["Origin", hour_of_hhmm("CRSDepTime").alias("hour")])
