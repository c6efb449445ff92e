"""Logistic regressions in few passes.  All rows are made up for these tests."""

from __future__ import annotations

import random

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from flightlab.ml import logistic


@pytest.fixture(scope="module")
def rows(spark):
    draw = random.Random(3)
    made = []
    for i in range(4000):
        year, code, place, size = draw.choice([1, 2, 3]), draw.choice(["a", "b", "c", None]), draw.choice("xyz"), draw.uniform(100, 4000)
        late = draw.random() < 0.2 + 0.3 * (code == "a") + 0.2 * (place == "x") + size / 20000
        made.append((i, year, code, "new" if year == 3 and i % 5 == 0 else place, size, float(late)))
    return spark.createDataFrame(made, "id int, year int, code string, place string, size double, late double").cache()


def chances(model, rows):
    return {r["id"]: r["p"] for r in model.transform(rows).select("id", vector_to_array("probability")[1].alias("p")).collect()}


@pytest.mark.parametrize("without", [None, "code", "size"])
def test_equals_a_gradient_fit_in_few_passes(rows, monkeypatch, without):
    passes, newton = [], logistic.newton
    monkeypatch.setattr(logistic, "newton", lambda sums, free: newton(lambda *at: passes.append(at[1]) or sums(*at), free))
    with logistic.LogisticRows(rows, ["code", "place"], ["size"], "late", F.col("year")) as table:
        found = chances(table.fit(F.col("group") < 3, without), rows.where("year < 3"))
    early = rows.where("year < 3")
    encoder = logistic.fit_encoder(early, [c for c in ("code", "place") if c != without], [c for c in ["size"] if c != without])
    plain = LogisticRegression(labelCol="late", maxIter=500, tol=1e-12).fit(encoder.transform(early))
    assert found == pytest.approx(chances(plain, encoder.transform(early).select("id", "features")), abs=1e-5)
    assert len(passes) <= 5 and sum(passes) <= 3


def test_wide_tables_are_fitted_by_gradients(rows, monkeypatch):
    fit = lambda: logistic.LogisticRows(rows, ["code", "place"], ["size"], "late", F.col("year"))
    with fit() as table:
        narrow = chances(table.fit(), rows)
    monkeypatch.setattr(logistic, "GRAM_SLOTS", 3)
    with fit() as table:
        assert table.blocks is None and chances(table.fit(), rows) == pytest.approx(narrow, abs=1e-3)


def test_a_value_seen_with_one_label_only_ends_the_search(spark):
    made = [("abc"[i % 3], float(i % 7), float(i % 3 == 0 or i % 2)) for i in range(300)]
    rows = spark.createDataFrame(made, "code string, size double, late double").withColumn("id", F.monotonically_increasing_id())
    with logistic.LogisticRows(rows, ["code"], ["size"], "late", F.lit(0)) as table:
        found = chances(table.fit(), rows)
    sure = [found[r["id"]] for r in rows.where("code = 'a'").collect()]
    assert min(sure) > 0.999
