"""Results that must not depend on sizes, partitions or interrupted runs."""

from __future__ import annotations

import io
import zipfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from flightlab.ml.features import category_dictionary
from flightlab.operators import stats
from flightlab.operators.profiling import describe_categorical, describe_numeric, duplicate_rows
from flightlab.plans.deliveries import ingest_raw
from flightlab.schema import FLIGHT_NAMES
from flightlab.streaming.flights import latest_snapshot


def test_duplicate_rows_of_nulls_and_copies(spark):
    rows = [(1, "a"), (1, "a"), (None, None), (None, None), (None, None), (2, "b"), (1, None)]
    got = duplicate_rows(spark.createDataFrame(rows, "x int, y string")).collect()
    assert {tuple(r) for r in got} == {(1, "a", 2), (None, None, 3)}


def test_few_repeated_rows_move_no_other_row(spark):
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100k")
    try:
        found = duplicate_rows(spark.range(50_000).select(F.greatest("id", F.lit(3)).alias("x"), F.lit("a").alias("y")))
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
        assert [tuple(r) for r in found.collect()] == [(3, "a", 4)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)


def test_area_under_roc_of_billions_of_rows(spark, monkeypatch):
    many = 4_000_000_000
    counts = spark.createDataFrame([(1.0, 0, many), (2.0, many, many), (3.0, many, 0)], "score double, pos long, neg long")
    monkeypatch.setattr(stats, "score_counts", lambda *_: counts)
    assert stats.area_under_roc(None, "label", "score").first()["auc"] == pytest.approx(0.875)


def test_binned_area_of_no_rows_is_null(spark):
    none = spark.createDataFrame([], "label int, score double")
    assert [r["auc"] for r in stats.area_under_roc_binned(none, "label", "score").collect()] == [None]


def test_unfinished_snapshots_are_ignored(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/batch_id=9/attempt=a1")
    spark.range(0).write.parquet(f"{tmp_path}/batch_id=10/attempt=a2")
    spark.range(7).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{tmp_path}/batch_id=10/attempt=a3")
    spark.range(7).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{tmp_path}/batch_id=11/attempt=a4")
    latest = latest_snapshot(spark, str(tmp_path))
    assert latest.columns == ["id"] and latest.count() == 0


def test_archives_with_number_names_all_arrive(spark, tmp_path):
    """The archives are made up for the test."""
    def archive(year: int | None) -> bytearray:
        packed = io.BytesIO()
        with zipfile.ZipFile(packed, "w") as z:
            lines = [",".join(FLIGHT_NAMES)] + ([",".join([str(year)] + ["1"] * (len(FLIGHT_NAMES) - 1))] if year else [])
            z.writestr(f"{year or 1987}.csv", "\n".join(lines) + "\n")
        return bytearray(packed.getvalue())

    table = lambda rows: spark.createDataFrame(rows, "archive_id long, archive_name string, content binary")
    empty = ingest_raw(spark, table([(0, "0", archive(None))]), f"{tmp_path}/empty")
    assert empty.count() == 0 and "Year" in empty.columns
    ingest_raw(spark, table([(1, "08", archive(2001))]), f"{tmp_path}/raw")
    both = ingest_raw(spark, table([(1, "08", archive(2001)), (2, "8", archive(2002))]), f"{tmp_path}/raw")
    assert sorted(r["Year"] for r in both.collect()) == [2001, 2002]
    # Another archive of a known name is another archive.
    more = ingest_raw(spark, table([(2, "8", archive(2002)), (3, "8", archive(2003))]), f"{tmp_path}/raw")
    assert sorted(r["Year"] for r in more.collect()) == [2001, 2002, 2003]


def test_reports_keep_their_rows_without_input(spark):
    none = spark.createDataFrame([], "x int, y double, s string, t string")
    assert [(r["column"], r["count"], r["mean"], r["p50"]) for r in describe_numeric(none).collect()] == [
        ("x", 0, None, None), ("y", 0, None, None)]
    assert [tuple(r) for r in describe_categorical(none).collect()] == [("s", 0, 0, None, None), ("t", 0, 0, None, None)]
    assert {tuple(r) for r in category_dictionary(none, ["s", "t"]).collect()} == {("s", None, 0, 0), ("t", None, 0, 0)}
    one = spark.createDataFrame([(1, 2.0)], "x int, y double")
    for few in (none, one):
        assert [r["corr"] for r in stats.correlation_matrix(few, ["x", "y"]).collect()] == [None] * 4
