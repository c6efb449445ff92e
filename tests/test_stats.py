"""Statistics operators on made-up continuous scores, where every row has its own score."""

from __future__ import annotations

import numpy as np

from flightlab.operators import stats


def _scored(spark, n=5000, seed=3):
    rng = np.random.default_rng(seed)
    label = rng.integers(0, 2, n)
    score = rng.normal(size=n) + label * 0.8
    score[:50] = 0.25  # a block of tied scores
    rows = [(float(s), int(y)) for s, y in zip(score, label)]
    return spark.createDataFrame(rows, "score double, label int"), score, label


def test_running_totals_match_cumsum(spark):
    df, score, _ = _scored(spark)
    got = stats.running_totals(df.withColumn("one", df.label * 0 + 1), "score", ["one"], buckets=7).toPandas()
    got = got.sort_values("score", ascending=False, kind="stable")
    order = np.sort(score)[::-1]
    # Inclusive count of rows with score >= s, for every row (ties share the last count of their score).
    expected = np.searchsorted(-order, -got["score"].to_numpy(), side="right")
    running = got.groupby("score")["one_running"].max().reindex(got["score"]).to_numpy()
    assert np.array_equal(running, expected)
    assert (got["one_total"] == len(score)).all()


def test_area_under_roc_on_continuous_scores(spark):
    df, score, label = _scored(spark)
    pos, neg = score[label == 1], np.sort(score[label == 0])
    below = np.searchsorted(neg, pos, "left")
    ties = np.searchsorted(neg, pos, "right") - below
    expected = (below.sum() + 0.5 * ties.sum()) / (len(pos) * len(neg))
    assert abs(stats.area_under_roc(df, "label", "score").first()["auc"] - expected) < 1e-12
    curve = stats.roc_curve(df, "label", "score").orderBy("threshold", ascending=False).collect()
    assert (curve[0]["fpr"], curve[0]["tpr"]) == (0.0, 0.0) and (curve[-1]["fpr"], curve[-1]["tpr"]) == (1.0, 1.0)
    assert len(curve) == len(set(score)) + 1
