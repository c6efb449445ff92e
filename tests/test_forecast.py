"""Drift and the delay forecast.  All rows are made up for these tests."""

from __future__ import annotations

import random

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from flightlab.operators.drift import input_drift
from flightlab.ml import logistic
from flightlab.plans.forecast import backtest

CLEAN = ("Year int, UniqueCarrier string, Origin string, Dest string, Month int, DayOfWeek int, CRSDepTime int, Distance float, "
         "CRSElapsedTime float, Delayed float")


def plain_drift(held, delivered, codes):
    share = lambda side, test: sum(map(test, side)) / len(side)
    values = set(held) | set(delivered)
    if codes:
        distance = sum(abs(share(held, lambda x: x == v) - share(delivered, lambda x: x == v)) for v in values) / 2
    else:
        distance = max(abs(share(held, lambda x: x <= v) - share(delivered, lambda x: x <= v)) for v in values)
    return distance, share(delivered, lambda x: x not in set(held))


def test_drift_equals_plain_computation(spark):
    draw = random.Random(2)
    side = lambda n, k: [(draw.choice(["a", "A", None, "b"][:k]), draw.randint(0, 5 * k) / 2) for _ in range(n)]
    a, b = side(90, 3), side(70, 4)
    frame = lambda rows: spark.createDataFrame(rows, "code string, number double")
    measured = lambda x, y: {r.input: (r.distance, r.unseen_rate) for r in input_drift(frame(x), frame(y), ["code"], ["number"]).collect()}
    for x, y in ((a, b), (b, a)):
        expected = {name: plain_drift([r[i] for r in x], [r[i] for r in y], i == 0) for i, name in enumerate(["code", "number"])}
        assert {k: pytest.approx(v) for k, v in measured(x, y).items()} == expected
    assert measured(a, a) == {"code": (0, 0), "number": (0, 0)}
    assert measured(a, []) == {"code": (None, None), "number": (None, None)}


def test_later_years_change_no_earlier_score(spark):
    draw = random.Random(6)
    rows = [(year, draw.choice("XY"), draw.choice(["A", "B", None]), draw.choice("CD"), draw.randint(1, 12), 1, draw.randint(0, 2359), 300.0, 60.0)
            for year in (2001, 2002, 2003) for _ in range(150)]
    rows = [(*r, float(draw.random() < (0.8 if r[1] == "X" else 0.2))) for r in rows]
    found = {r.Year: r for r in backtest(spark.createDataFrame(rows, CLEAN)).collect()}
    assert found.keys() == {2002, 2003} and found[2003].train_rows == 300 and found[2002].test_rows == 150
    assert found[2002].auc > 0.65 and found[2002].delay_rate == pytest.approx(sum(r[-1] for r in rows[150:300]) / 150)
    changed = spark.createDataFrame(rows, CLEAN).withColumn("Delayed", F.when(F.col("Year") == 2003, 0).otherwise(F.col("Delayed")).cast("float"))
    again = {r.Year: r for r in backtest(changed).collect()}
    assert again[2002] == found[2002] and again[2003].auc is None


def test_rows_are_packed_once_for_all_years(spark, tmp_path, monkeypatch):
    draw, packed, encoder = random.Random(8), [], logistic.fit_encoder
    monkeypatch.setattr(logistic, "fit_encoder", lambda *args: packed.append(1) or encoder(*args))
    rows = [(year, draw.choice("XY"), "A", "C", draw.randint(1, 12), 1, 900, 300.0, 60.0, float(draw.random() < 0.5)) for year in (2001, 2002, 2003) for _ in range(60)]
    assert backtest(spark.createDataFrame(rows, CLEAN), model_dir=str(tmp_path / "model")).count() == 2
    assert len(packed) == 1 and len(PipelineModel.load(str(tmp_path / "model")).stages) == 4
