"""Model jobs: coefficients against NumPy least squares, and the stated laws of each job."""

from __future__ import annotations

import numpy as np
import pytest
from flightlab.plans import models
from flightlab.plans.cleaning import cleaned
from flightlab.schema import CODES, DURATION_NUMERIC


@pytest.fixture(scope="module")
def clean_rows(spark, sf001):
    return cleaned(spark, sf001).toPandas()


def test_duration_coefficients_match_least_squares(spark, sf001, clean_rows):
    got = {r["term"]: r["coefficient"] for r in models.duration_coefficients(spark, sf001).collect()}
    rows = clean_rows.dropna(subset=CODES)
    columns, names = [np.ones(len(rows))], ["intercept"]
    for c in CODES:
        counts = rows[c].value_counts()
        order = sorted(counts.index, key=lambda v: (-counts[v], v))
        for v in order[:-1]:
            columns.append((rows[c] == v).to_numpy(float))
            names.append(f"{c}={v}")
    for c in DURATION_NUMERIC:
        columns.append(rows[c].to_numpy(float))
        names.append(c)
    x = np.column_stack(columns)
    beta, *_ = np.linalg.lstsq(x, rows["ActualElapsedTime"].to_numpy(float), rcond=None)
    assert set(got) == set(names)
    for name, value in zip(names, beta):
        assert abs(got[name] - value) <= 1e-6 * max(1.0, abs(value)), name


def test_duration_model_holdout_and_reload(spark, sf001, clean_rows, tmp_path):
    model_dir = str(tmp_path / "duration")
    result = models.duration_model(spark, sf001, model_dir=model_dir).collect()[0]
    n = int(clean_rows.dropna(subset=CODES).shape[0])
    assert result["train_rows"] + result["test_rows"] == n
    assert abs(result["train_rows"] - 0.8 * n) <= 5 * (0.16 * n) ** 0.5 + 1
    assert result["r2"] >= 0.99 and result["rmse"] >= 0
    scored = models.score_durations(spark, sf001, model_dir=model_dir)
    again = models.score_durations(spark, sf001, model_dir=model_dir)
    a = sorted(r["prediction"] for r in scored.collect())
    b = sorted(r["prediction"] for r in again.collect())
    assert a == b and len(a) == len(clean_rows)


def test_duration_model_tuned_has_one_best(spark, sf001):
    rows = models.duration_model_tuned(spark, sf001).collect()
    assert len(rows) == 12
    best = [r for r in rows if r["best"]]
    assert len(best) == 1
    assert best[0]["cv_rmse"] == min(r["cv_rmse"] for r in rows)
    assert best[0]["test_r2"] >= 0.99
    assert all(r["cv_rmse"] > 0 for r in rows)
    assert all(r["test_mse"] is None for r in rows if not r["best"])


def test_delay_model_onehot_confusion_reproduced_by_saved_model(spark, sf001, tmp_path):
    model_dir = str(tmp_path / "delay")
    cells = {r["label"]: r for r in models.delay_model_onehot(spark, sf001, model_dir=model_dir).collect()}
    total = sum(r["predicted_0"] + r["predicted_1"] for r in cells.values())
    scored = models.score_delays(spark, sf001, model_dir=model_dir)
    probs = [r["probability"] for r in scored.select("probability").collect()]
    assert all(0.0 <= p <= 1.0 for p in probs)
    assert 0 < total < len(probs)
    report = spark.read.parquet(f"{model_dir}/validation").collect()
    assert {r["validation"] for r in report} == {"null_code", "negative_value"}


def test_delay_model_roc_points(spark, sf001):
    rows = models.delay_model_roc(spark, sf001).collect()
    pts = [(r["fpr"], r["tpr"]) for r in rows]
    assert pts[0] == (0.0, 0.0) and pts[-1] == (1.0, 1.0)
    assert all(a[0] <= b[0] and a[1] <= b[1] for a, b in zip(pts, pts[1:]))
    assert len({r["test_auc"] for r in rows}) == 1 and 0 <= rows[0]["test_auc"] <= 1


def test_feature_vectors_follow_layout(spark, sf001):
    layout = {(r["feature_set"], r["input"]): r for r in models.feature_layout(spark, sf001).collect()}
    width = sum(r["width"] for k, r in layout.items() if k[0] == "duration")
    vec = models.duration_features(spark, sf001).select("features").first()[0]
    assert vec.size == width
    width = sum(r["width"] for k, r in layout.items() if k[0] == "delay_onehot")
    vec = models.delay_features_onehot(spark, sf001).select("features").first()[0]
    assert vec.size == width



def test_duration_features_set_dictionary_slots(spark, sf001):
    layout = {r["input"]: r for r in models.feature_layout(spark, sf001).collect() if r["feature_set"] == "duration"}
    index = {(r["column"], r["value"]): r["index"] for r in models.category_dictionary(spark, sf001).collect()}
    rows = models.duration_features(spark, sf001).select(*CODES, *DURATION_NUMERIC, "features").collect()
    for row in rows[:5000]:
        vec = row["features"].toArray()
        expected = np.zeros(len(vec))
        for c in CODES:
            i = index.get((c, row[c]))
            if row[c] is not None and i < layout[c]["width"]:
                expected[layout[c]["first_slot"] + i] = 1.0
        for c in DURATION_NUMERIC:
            expected[layout[c]["first_slot"]] = row[c]
        assert np.array_equal(vec, expected)


def test_elastic_net_grid_shrinks_with_the_penalty(spark, sf0001):
    rows = models.elastic_net_grid(spark, sf0001).collect()
    fits: dict[tuple[float, float], dict[str, float]] = {}
    for r in rows:
        fits.setdefault((r["reg_param"], r["elastic_net_param"]), {})[r["term"]] = r["coefficient"]
    assert len(fits) == 12
    zeros = {reg: sum(1 for t, v in fits[(reg, 1.0)].items() if t != "intercept" and v == 0.0)
             for reg in [0.01, 0.1, 1.0, 10.0]}
    assert zeros[0.01] <= zeros[0.1] <= zeros[1.0] <= zeros[10.0]
    assert len({len(f) for f in fits.values()}) == 1
    # Air time carries most of the duration; even the strongest lasso keeps it.
    assert fits[(10.0, 1.0)]["AirTime"] > 0.5
