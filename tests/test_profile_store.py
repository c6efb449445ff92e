"""Stored profiles that merge.  All flight records are made up for these tests."""

from __future__ import annotations

import random
import statistics

import pytest
from pyspark.sql import functions as F

from flightlab.plans.profile_store import add_profiles, read_profile
from flightlab.schema import FLIGHT_COLUMNS, FLIGHT_SCHEMA


@pytest.fixture(scope="module")
def parts():
    draw = random.Random(8)
    value = lambda name, kind: None if name == "AirTime" or draw.random() < 0.1 else (
        draw.choice(["", "a", "A", "b "]) if kind == "string" else 7 if name == "Year" else int(draw.gauss(50, 400)))
    rows = lambda n: [tuple(value(*c) for c in FLIGHT_COLUMNS) for _ in range(n)]
    return {"history": rows(3000), "1": rows(500), "2": rows(1), "3": []}


def store(spark, folder, names, parts):
    rows = [(*r, name) for name in names for r in parts[name]]
    records = spark.createDataFrame(rows, FLIGHT_SCHEMA.simpleString()[7:-1].replace(":", " ") + ", source string")
    add_profiles(spark, records, spark.createDataFrame([(n,) for n in names], "source string"), folder)


def assert_profile(found, rows):
    found = {r["column"]: r for r in found.collect()}
    assert list(found) == [c for c, _ in FLIGHT_COLUMNS]
    for i, (name, kind) in enumerate(FLIGHT_COLUMNS):
        values, got = sorted(r[i] for r in rows if r[i] is not None), found[name]
        assert (got["count"], got["nulls"]) == (len(values), len(rows) - len(values))
        assert abs(got["distinct"] - len(set(values))) <= 0.1 * len(set(values))
        if kind == "string" or not values:
            assert [got[c] for c in ("mean", "stddev", "min", "p25", "p50", "p75", "max")] == [None] * 7
            continue
        assert (got["min"], got["max"]) == (values[0], values[-1])
        assert got["mean"] == pytest.approx(statistics.fmean(values)) and got["stddev"] == pytest.approx(statistics.stdev(values))
        for q, x in ((0.25, got["p25"]), (0.5, got["p50"]), (0.75, got["p75"])):
            first, n = values.index(x), len(values)
            last = first + values.count(x) - 1
            assert first - 0.01 * n - 1 <= q * n <= last + 0.01 * n + 1


def test_profiles_merge_in_any_order_and_are_replaced(spark, tmp_path, parts):
    everything = [r for rows in parts.values() for r in rows]
    for folder, order in (("a", [["history"], ["1", "2"], ["3"]]), ("b", [["3", "1"], ["2"], ["history"], ["1"], ["1", "2"]])):
        for names in order:
            store(spark, str(tmp_path / folder), names, parts)
        assert_profile(read_profile(spark, str(tmp_path / folder)), everything)
    # An archive that comes again without records takes its earlier ones away.
    store(spark, str(tmp_path / "a"), ["1"], {"1": []})
    assert_profile(read_profile(spark, str(tmp_path / "a")), parts["history"] + parts["2"])


def test_single_value_has_no_deviation(spark, tmp_path):
    row = tuple(4 if kind == "int" else "x" for _, kind in FLIGHT_COLUMNS)
    store(spark, str(tmp_path / "one"), ["1"], {"1": [row]})
    found = read_profile(spark, str(tmp_path / "one")).where(F.col("column") == "Month").head()
    assert (found["mean"], found["stddev"], found["p50"], found["distinct"]) == (4.0, None, 4.0, 1)
