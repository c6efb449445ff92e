"""Merging deliveries into the flight history.  All flight records are made up for these tests."""

from __future__ import annotations

import pytest

from flightlab.operators.sets import distinct_rows, row_hashes, rows_missing_from
from flightlab.plans import history
from flightlab.schema import FLIGHT_COLUMNS, FLIGHT_SCHEMA
from flightlab.sources import versions


def flights(spark, rows):
    """Records that differ in year, month, flight number and registration only."""
    given = {"Year": 0, "Month": 1, "FlightNum": 2, "TailNum": 3}
    full = [tuple(r[given[n]] if n in given else (None if n == "ArrDelay" else 1 if kind == "int" else "A") for n, kind in FLIGHT_COLUMNS)
            for r in rows]
    return spark.createDataFrame(full, FLIGHT_SCHEMA)


def counts(report):
    return {(r.Year, r.Month): (r.held, r.delivered, r.added, r.total) for r in report.collect()}


HELD = [(2001, 1, 7, "N1"), (2001, 1, 7, "N1"), (2001, 1, 7, "n1"), (2001, 2, 8, None), (None, 2, 9, "N2")]
NEW = [(2001, 1, 7, "N1"), (2001, 1, 9, "N1"), (2001, 1, 9, "N1"), (2001, 2, 8, None), (2003, 12, 1, "N3"), (None, 2, 9, "N2"), (None, 2, 9, "N4")]


@pytest.fixture
def folder(spark, tmp_path):
    path = str(tmp_path / "history")
    history._add(spark, path, distinct_rows(flights(spark, HELD)))
    return path


def test_merge_accounts_for_every_month_and_repeats_without_effect(spark, folder):
    new = flights(spark, NEW)
    assert counts(history.merge_records(spark, new, folder)) == {
        (2001, 1): (2, 3, 1, 3), (2001, 2): (1, 1, 0, 1), (2003, 12): (0, 1, 1, 1), (None, 2): (1, 2, 1, 2)}
    merged = history.read_history(spark, folder)
    assert sorted(map(str, merged.collect())) == sorted(map(str, flights(spark, HELD + NEW).distinct().collect()))
    again = counts(history.merge_records(spark, new.orderBy("FlightNum"), folder))
    assert all(added == 0 and held == total for held, _, added, total in again.values())
    assert history.read_history(spark, folder).count() == merged.count() == 7


def test_only_delivered_months_are_compared(spark, folder, monkeypatch):
    """Months without a year or number count as well."""
    compared = set()

    def watched(new, held, *more):
        compared.update((r.Year, r.Month) for r in held.collect())
        return rows_missing_from(new, held, *more)

    monkeypatch.setattr(history, "rows_missing_from", watched)
    new = flights(spark, [(2001, 2, 8, None), (2001, 2, 5, "N5"), (None, 2, 9, "N2"), (2001, None, 1, "N1"), (2001, None, 1, "N1")])
    assert counts(history.merge_records(spark, new, folder)) == {
        (2001, 1): (2, 0, 0, 2), (2001, 2): (1, 2, 1, 2), (None, 2): (1, 1, 0, 1), (2001, None): (0, 2, 1, 1)}
    assert compared == {(2001, 2), (None, 2)}
    assert counts(history.merge_records(spark, new, folder))[2001, None] == (1, 2, 0, 1)


def test_stopped_merge_leaves_the_old_history_whole(spark, folder, monkeypatch):
    before = sorted(map(str, history.read_history(spark, folder).collect()))

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(versions, "publish", stop)
        with pytest.raises(KeyboardInterrupt):
            history.merge_records(spark, flights(spark, NEW), folder)
    assert sorted(map(str, history.read_history(spark, folder).collect())) == before
    history.merge_records(spark, flights(spark, NEW), folder)
    assert history.read_history(spark, folder).count() == 7


def test_merge_of_nothing(spark, folder, tmp_path):
    none = flights(spark, [])
    assert all(row[1:3] == (0, 0) for row in counts(history.merge_records(spark, none, folder)).values())
    assert history.merge_records(spark, none, str(tmp_path / "new")).count() == 0


def test_delivered_archives_merge_like_plain_sets(spark, sf0001):
    from flightlab.plans.deliveries import read_flight_files
    from flightlab.schema import FLIGHT_NAMES
    from flightlab.sources.tables import read_flights

    held = {tuple(r) for r in read_flights(spark, sf0001).collect()}
    delivered = [tuple(r) for r in read_flight_files(spark, sf0001).select(*FLIGHT_NAMES).collect()]
    months = {r[:2] for r in held} | {r[:2] for r in delivered}
    in_month = lambda rows, month: sum(r[:2] == month for r in rows)
    new = set(delivered) - held
    assert counts(history.merge_deliveries(spark, sf0001)) == {
        m: (in_month(held, m), in_month(delivered, m), in_month(new, m), in_month(held | new, m)) for m in months}


def test_rows_missing_compare_nulls_and_case(spark):
    a = spark.createDataFrame([(1, None), (1, "x"), (2, None)], "n int, s string")
    b = spark.createDataFrame([(1, None), (1, "X")], "n int, s string")
    assert sorted(map(tuple, rows_missing_from(a, b).collect()), key=str) == [(1, "x"), (2, None)]


def test_known_hashes_change_no_result(spark):
    a = spark.createDataFrame([(1, None), (1, None), (1, "x"), (2, None), (2, None)], "n int, s string")
    b = spark.createDataFrame([(1, None), (1, None), (3, "x")], "n int, s string")
    for hashes in (None, row_hashes(a)):
        assert sorted(map(tuple, distinct_rows(a, hashes).collect()), key=str) == [(1, "x"), (1, None), (2, None)]
        assert sorted(map(tuple, rows_missing_from(a, b, hashes).collect()), key=str) == [(1, "x"), (2, None)]
