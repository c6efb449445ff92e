"""Reports on small made-up tables whose answers are worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from flightlab.operators import aggregates, profiling, reference, stats
from flightlab.sources.files import publish_csv, read_csv


def rows(df) -> set[tuple]:
    return {tuple(r) for r in df.collect()}


def test_regression_metrics(spark):
    scored = spark.createDataFrame([(1.0, 2.0), (2.0, 2.0), (3.0, 3.0), (6.0, 5.0)], "y double, prediction double")
    # Squared errors 1, 0, 0, 1; squared distances from the mean of 3: 4, 1, 0, 9.
    assert tuple(stats.regression_metrics(scored, "y").first()) == pytest.approx((4, 0.5, 0.5 ** 0.5, 1 - 2 / 14))
    same = spark.createDataFrame([(2.0, 1.0)], "y double, prediction double")
    assert stats.regression_metrics(same, "y").first()["r2"] is None


def test_confusion_counts_and_rates(spark):
    cells = [(1, 1)] * 3 + [(1, 0)] * 2 + [(0, 1)] + [(0, 0)] * 4
    scored = spark.createDataFrame([(y, float(p)) for y, p in cells], "y int, p double")
    assert rows(stats.confusion_matrix(scored, "y", "p")) == {(0, 4, 1), (1, 2, 3)}
    assert tuple(stats.classification_metrics(scored, "y", "p").first()) == (3, 1, 2, 4, 0.7, 0.75, 0.6)


def test_roc_curve_with_a_tie(spark):
    scored = spark.createDataFrame([(1, 0.9), (0, 0.5), (1, 0.5), (0, 0.1)], "y int, s double")
    assert rows(stats.roc_curve(scored, "y", "s")) == {(1.9, 0.0, 0.0), (0.9, 0.0, 0.5), (0.5, 0.5, 1.0), (0.1, 1.0, 1.0)}
    assert stats.area_under_roc(scored, "y", "s").first()[0] == 0.875
    assert stats.area_under_roc(scored.where("y = 1"), "y", "s").first()[0] is None
    assert rows(stats.roc_curve(scored.where("false"), "y", "s")) == set()


def test_coverage_ranges_and_missing_values(spark):
    flights = spark.createDataFrame(
        [(1999, 12, 5), (2000, 1, None), (2000, None, 70), (1999, 2, -1)], "Year int, Month int, x int")
    assert tuple(profiling.period_coverage(flights).first()) == (1999, 2, 2000, 1)
    assert rows(profiling.range_violations(flights, {"x": (0, 59), "Month": (1, 12)})) == {("x", -1, 70, 2, 1), ("Month", 1, 12, 0, 1)}
    assert rows(profiling.missing_by_group(flights, "Year", ["Month", "x"])) == {
        (1999, "Month", 2, 0), (1999, "x", 2, 0), (2000, "Month", 2, 1), (2000, "x", 2, 1)}


def test_repeated_rows_with_nulls(spark):
    table = spark.createDataFrame([(1, None), (1, None), (1, "a"), (None, None), (None, None), (None, None)], "x int, s string")
    assert rows(profiling.duplicate_rows(table)) == {(1, None, 2), (None, None, 3)}


def test_sketched_summary_of_few_values(spark):
    table = spark.createDataFrame([(1, 1.5), (2, None), (3, None)], "x int, y double")
    found = {r["column"]: tuple(r)[1:] for r in profiling.describe_numeric(table, exact=False).collect()}
    assert found == {"x": (3, 2.0, 1.0, 1.0, 1.0, 2.0, 3.0, 3.0), "y": (1, 1.5, None, 1.5, 1.5, 1.5, 1.5, 1.5)}


def test_top_values_share_all_rows(spark):
    table = spark.createDataFrame([("b",), ("a",), ("a",), ("b",), ("c",), (None,), (None,), (None,)], "code string")
    assert [tuple(r) for r in aggregates.top_by_count(table, "code", 2).orderBy("rank").collect()] == [
        (1, "a", 2, 0.25), (2, "b", 2, 0.25)]


def test_codes_missing_from_the_lists(spark):
    flights = spark.createDataFrame(
        [("AA", "JFK", "XXX"), ("ZZ", "XXX", "XXX"), (None, "AA", None)], "UniqueCarrier string, Origin string, Dest string")
    airports = spark.createDataFrame([("JFK",), (None,)], "iata string")
    carriers = spark.createDataFrame([("AA",)], "code string")
    assert rows(reference.code_reference_check(flights, airports, carriers)) == {
        ("carrier", "ZZ", 1), ("origin", "XXX", 1), ("origin", "AA", 1), ("dest", "XXX", 2)}


def test_csv_appears_only_when_complete(spark, tmp_path):
    path = str(tmp_path / "out")
    table = spark.range(5)
    stopped = table.select(F.when(F.col("id") == 4, F.raise_error(F.lit("stopped"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="stopped"):
        publish_csv(stopped, path)
    assert not (tmp_path / "out").exists()
    assert read_csv(spark, publish_csv(table, path)).count() == 5
    with pytest.raises(FileExistsError):
        publish_csv(table, path)
