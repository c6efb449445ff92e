"""Calibrated delay probabilities and the worth of each fact.  All flights are made up for these tests."""

from __future__ import annotations

import random

import pytest
from pyspark.ml import PipelineModel

from flightlab.plans.calibration import calibrate, drivers, reliability
from flightlab.plans.forecast import backtest

CLEAN = ("Year int, UniqueCarrier string, Origin string, Dest string, Month int, DayOfWeek int, CRSDepTime int, Distance float, "
         "CRSElapsedTime float, Delayed float")


def made_up(n, years=(2001, 2002, 2003)):
    """Flights whose delays depend on carrier and hour alone."""
    draw = random.Random(6)
    rows = []
    for _ in range(n):
        carrier, hour = draw.choice(["A", "B", "C"]), draw.randint(0, 23)
        late = draw.random() < {"A": 0.1, "B": 0.4, "C": 0.7}[carrier] * (0.5 + hour / 46)
        rows.append((draw.choice(years), carrier, draw.choice(["X", "Y", None]), draw.choice(["X", "Z"]), draw.randint(1, 12), draw.randint(1, 7),
                     hour * 100, float(draw.randint(100, 900)), float(draw.randint(40, 200)), float(late)))
    return rows


def test_reliability_of_known_probabilities(spark):
    rows = [(1.0, 1.0), (0.0, 0.95), (1.0, 0.3), (0.0, 0.3), (0.0, 0.3), (0.0, 0.0)]
    got = {r["bin"]: tuple(r)[2:] for r in reliability(spark.createDataFrame(rows, "Delayed double, raw double"), ["raw"]).collect()}
    assert got == {9: (2, pytest.approx(0.975), 0.5), 3: (3, 0.3, pytest.approx(1 / 3)), 0: (1, 0.0, 0.0)}


def test_calibrated_probabilities_hold_and_keep_their_order(spark, tmp_path):
    flights = spark.createDataFrame(made_up(12000), CLEAN)
    report = calibrate(flights, str(tmp_path / "model"), str(tmp_path / "scores")).collect()
    scores = spark.read.parquet(str(tmp_path / "scores")).toPandas().sort_values(["raw", "calibrated"])
    assert scores["calibrated"].is_monotonic_increasing and abs(len(scores) - 1800) < 5 * (0.1275 * 12000) ** 0.5 + 1
    squares = lambda c: ((scores[c] - scores["Delayed"]) ** 2).mean()
    assert squares("calibrated") < squares("raw") + 0.003
    for stage in ("raw", "calibrated"):
        bins = [r for r in report if r["stage"] == stage]
        assert sum(r["flights"] for r in bins) == len(scores)
        assert all(r["bin"] / 10 <= r["mean_probability"] <= (r["bin"] + 1) / 10 for r in bins)
    assert all(abs(r["mean_probability"] - r["delay_rate"]) < 0.15 for r in report if r["stage"] == "calibrated" and r["flights"] > 200)
    assert len(PipelineModel.load(str(tmp_path / "model")).stages) == 5


def test_no_flights_give_no_calibration(spark, tmp_path):
    assert calibrate(spark.createDataFrame([], CLEAN), str(tmp_path / "m"), str(tmp_path / "s")).count() == 0


def test_facts_that_matter_are_missed(spark):
    flights = spark.createDataFrame(made_up(3000), CLEAN)
    found = {r["feature"]: r for r in drivers(flights).collect()}
    assert len(found) == 8 and len({r["auc"] for r in found.values()}) == 1
    latest = {r["Year"]: r["auc"] for r in backtest(flights).collect()}[2003]
    assert found["Month"]["auc"] == pytest.approx(latest, abs=1e-3)
    loss = {name: r["auc"] - r["auc_without"] for name, r in found.items()}
    assert sorted(loss, key=loss.get)[-2:] == ["CRSDepHour", "UniqueCarrier"]


def test_single_year_or_label_gives_no_areas(spark):
    assert drivers(spark.createDataFrame(made_up(50, [2001]), CLEAN)).count() == 0
    on_time = [(*r[:-1], 0.0) for r in made_up(50)]
    assert {(r["auc"], r["auc_without"]) for r in drivers(spark.createDataFrame(on_time, CLEAN)).collect()} == {(None, None)}
