"""Jobs whose results are random or approximate, checked against their stated bounds
with exact values computed by brute force over the same rows."""

from __future__ import annotations

import math

import numpy as np
import pytest

from flightlab.plans import evaluation, profiles, reports
from flightlab.plans.cleaning import cleaned
from flightlab.schema import INT_COLUMNS


@pytest.fixture(scope="module")
def clean_rows(spark, sf001):
    return cleaned(spark, sf001).toPandas()


def _within(count, n, p):
    return abs(count - p * n) <= 5 * math.sqrt(p * (1 - p) * n) + 1


def test_flights_by_year_sample_bounds(spark, sf001, clean_rows):
    n_y = clean_rows.groupby("Year").size()
    got = {r["Year"]: r["flights"] for r in reports.flights_by_year(spark, sf001).collect()}
    for year, n in n_y.items():
        assert got.get(year, 0) <= n and _within(got.get(year, 0), n, 0.5)
        if n >= 100:
            assert year in got
    rows = reports.flights_by_year(spark, sf001).collect()
    assert [r["Year"] for r in rows] == sorted(r["Year"] for r in rows)
    assert rows == reports.flights_by_year(spark, sf001).collect()


def test_flights_by_month_sample_bounds(spark, sf001, clean_rows):
    n_m = clean_rows.groupby("Month").size()
    got = {r["Month"]: r["flights"] for r in reports.flights_by_month(spark, sf001).collect()}
    for month, n in n_m.items():
        assert got.get(month, 0) <= n and _within(got.get(month, 0), n, 0.75)


def test_sample_rows_is_a_seeded_sub_multiset(spark, sf001, clean_rows):
    a = reports.sample_rows(spark, sf001)
    n = len(clean_rows)
    count = a.count()
    assert _within(count, n, 0.25)
    assert a.collect() == reports.sample_rows(spark, sf001).collect()
    assert a.collect() != reports.sample_rows(spark, sf001, seed=44).collect()
    from flightlab.operators.cleaning import select_columns
    assert a.exceptAll(select_columns(cleaned(spark, sf001))).count() == 0


def test_train_test_split_is_disjoint_and_whole(spark, sf001, clean_rows):
    split = reports.train_test_split(spark, sf001)
    n = len(clean_rows)
    train = split.filter("split = 'train'").count()
    assert split.count() == n and _within(train, n, 0.8)
    assert split.drop("split").exceptAll(cleaned(spark, sf001)).count() == 0
    assert split.collect() == reports.train_test_split(spark, sf001).collect()


def test_approx_distinct_routes_within_ten_percent(spark, sf001, clean_rows):
    got = reports.approx_distinct_routes(spark, sf001).first()
    both = clean_rows.dropna(subset=["Origin", "Dest"])
    exact = {"routes": len(both.groupby(["Origin", "Dest"])), "origins": clean_rows["Origin"].nunique(),
             "carriers": clean_rows["UniqueCarrier"].nunique()}
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.1 * v


def test_approx_delay_quantiles_rank_bound(spark, sf001, clean_rows):
    for row in reports.approx_delay_quantiles(spark, sf001).collect():
        values = np.sort(clean_rows.loc[clean_rows["UniqueCarrier"] == row["UniqueCarrier"], "ArrDelay"].to_numpy())
        n = len(values)
        assert row["flights"] == n and row["p50"] <= row["p90"]
        for name, q in [("p50", 0.5), ("p90", 0.9)]:
            v = row[name]
            assert v in values
            lo, hi = np.searchsorted(values, v, "left"), np.searchsorted(values, v, "right")
            # Some rank of the value lies within 0.01 n + 1 of q n.
            assert lo - (0.01 * n + 1) <= q * n <= hi + (0.01 * n + 1)


def test_describe_numeric_approx_rank_bound(spark, sf001):
    flights = spark.read.parquet(f"{sf001}/flights.parquet").toPandas()
    exact = {r["column"]: r for r in profiles.describe_numeric(spark, sf001).collect()}
    for row in profiles.describe_numeric_approx(spark, sf001).collect():
        c = row["column"]
        assert c in INT_COLUMNS
        for k in ["count", "min", "max"]:
            assert row[k] == exact[c][k]
        values = np.sort(flights[c].dropna().to_numpy())
        n = len(values)
        for name, q in [("p25", 0.25), ("p50", 0.5), ("p75", 0.75)]:
            v = row[name]
            lo, hi = np.searchsorted(values, v, "left"), np.searchsorted(values, v, "right")
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n
        assert row["min"] <= row["p25"] <= row["p50"] <= row["p75"] <= row["max"]


def test_area_under_roc_binned_close_to_exact(spark, sf001):
    exact = evaluation.area_under_roc(spark, sf001).first()["auc"]
    binned = evaluation.area_under_roc_binned(spark, sf001).first()["auc"]
    assert abs(exact - binned) <= 0.01


def test_area_under_roc_equals_rank_statistic(spark, sf001, clean_rows):
    pos = clean_rows.loc[clean_rows["Delayed"] == 1, "DepDelay"].to_numpy()
    neg = clean_rows.loc[clean_rows["Delayed"] == 0, "DepDelay"].to_numpy()
    neg_sorted = np.sort(neg)
    below = np.searchsorted(neg_sorted, pos, "left")
    ties = np.searchsorted(neg_sorted, pos, "right") - below
    expected = (below.sum() + 0.5 * ties.sum()) / (len(pos) * len(neg))
    assert abs(evaluation.area_under_roc(spark, sf001).first()["auc"] - expected) < 1e-12


def test_keyed_sampling_ignores_the_layout(spark, sf001):
    from flightlab.operators import sampling

    key = ["Year", "Month", "DayofMonth", "UniqueCarrier", "FlightNum", "Origin", "CRSDepTime"]
    rows = cleaned(spark, sf001)
    a = sampling.sample_rows(rows, 0.25, 42, key=key)
    b = sampling.sample_rows(rows.repartition(7), 0.25, 42, key=key)
    assert a.count() == b.count() and a.exceptAll(b).count() == 0
    n = rows.count()
    assert abs(a.count() - 0.25 * n) <= 5 * math.sqrt(0.1875 * n) + 1
    train, test = sampling.train_test_split(rows.repartition(5), 0.8, 7, key=key)
    assert train.count() + test.count() == n
    assert train.join(test, key, "left_semi").count() == 0
