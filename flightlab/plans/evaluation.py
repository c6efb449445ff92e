"""Evaluation jobs with stand-in predictions taken from the flights themselves.

Scheduled elapsed time stands in as a prediction of actual elapsed time,
and departure delay as a score (and, above 0, a prediction) of arrival
delay.  They exercise the same metric operators the models use, on the
whole cleaned table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlab.operators import stats
from flightlab.plans.cleaning import CLEAN_FLIGHTS_SQL, cleaned

_C = f"({CLEAN_FLIGHTS_SQL})"

REGRESSION_METRICS_SQL = f"""
WITH s AS (SELECT ActualElapsedTime::DOUBLE AS y, CRSElapsedTime::DOUBLE AS p FROM {_C}),
a AS (SELECT count(*) AS rows, avg((y - p) * (y - p)) AS mse, sum((y - p) * (y - p)) AS sse,
             var_pop(y) * count(*) AS sst FROM s)
SELECT rows, mse, sqrt(mse) AS rmse, CASE WHEN sst > 0 THEN 1 - sse / sst END AS r2 FROM a"""
CONFUSION_MATRIX_SQL = f"""
SELECT CAST(Delayed AS INTEGER) AS label,
       count(*) FILTER (WHERE DepDelay <= 0) AS predicted_0,
       count(*) FILTER (WHERE DepDelay > 0) AS predicted_1
FROM {_C} GROUP BY 1"""
CLASSIFICATION_METRICS_SQL = f"""
WITH c AS (SELECT count(*) FILTER (WHERE Delayed = 1 AND DepDelay > 0) AS tp,
                  count(*) FILTER (WHERE Delayed = 0 AND DepDelay > 0) AS fp,
                  count(*) FILTER (WHERE Delayed = 1 AND DepDelay <= 0) AS fn,
                  count(*) FILTER (WHERE Delayed = 0 AND DepDelay <= 0) AS tn FROM {_C})
SELECT tp, fp, fn, tn,
       CASE WHEN tp + fp + fn + tn > 0 THEN (tp + tn) / (tp + fp + fn + tn) END AS accuracy,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall
FROM c"""
_SCORE_COUNTS = f"""
g AS (SELECT DepDelay::DOUBLE AS score, count(*) FILTER (WHERE Delayed = 1) AS pos,
             count(*) FILTER (WHERE Delayed = 0) AS neg FROM {_C} GROUP BY 1),
c AS (SELECT score, pos, neg,
             sum(pos) OVER (ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS tp,
             sum(neg) OVER (ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS fp,
             sum(pos) OVER () AS P, sum(neg) OVER () AS N FROM g)"""
ROC_CURVE_SQL = f"""
WITH {_SCORE_COUNTS}
SELECT score AS threshold, CASE WHEN N > 0 THEN fp / N END AS fpr, CASE WHEN P > 0 THEN tp / P END AS tpr FROM c
UNION ALL
SELECT max(score) + 1, CASE WHEN max(N) > 0 THEN 0.0 END, CASE WHEN max(P) > 0 THEN 0.0 END FROM c
HAVING count(*) > 0"""
AREA_UNDER_ROC_SQL = f"""
WITH {_SCORE_COUNTS}
SELECT CASE WHEN max(P) > 0 AND max(N) > 0
            THEN sum(neg * (tp - pos) + neg * pos / 2.0) / (max(P)::DOUBLE * max(N)) END AS auc FROM c"""


def _stand_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned rows with the departure-delay prediction (1 when DepDelay > 0)."""
    return cleaned(spark, tables_dir).withColumn("dep_late", (F.col("DepDelay") > 0).cast("double"))


def regression_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MSE, RMSE and R^2 of scheduled as a predictor of actual elapsed time."""
    return stats.regression_metrics(cleaned(spark, tables_dir), "ActualElapsedTime", "CRSElapsedTime")


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of arrival delay (label) against departure delay above 0 (prediction)."""
    return stats.confusion_matrix(_stand_in(spark, tables_dir), "Delayed", "dep_late")


def classification_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy, precision and recall of departure delay as a predictor of arrival delay."""
    return stats.classification_metrics(_stand_in(spark, tables_dir), "Delayed", "dep_late")


def roc_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC points of departure delay as a score for the arrival-delay label."""
    return stats.roc_curve(cleaned(spark, tables_dir), "Delayed", "DepDelay")


def area_under_roc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact area under the ROC curve of departure delay as a score (ties count one half)."""
    return stats.area_under_roc(cleaned(spark, tables_dir), "Delayed", "DepDelay")


def area_under_roc_binned(spark: SparkSession, tables_dir: str, bins: int = 1000) -> DataFrame:
    """Area under the departure-delay ROC curve cut into at most ``bins`` score ranges."""
    return stats.area_under_roc_binned(cleaned(spark, tables_dir), "Delayed", "DepDelay", bins)
