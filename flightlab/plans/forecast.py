"""Forecasts of delays from what is known before departure, and how far they can be trusted."""

from __future__ import annotations

from multiprocessing.pool import ThreadPool

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlab.functions.columns import hour_of_hhmm
from flightlab.ml.logistic import LogisticRows
from flightlab.ml.models import save_model
from flightlab.operators.cleaning import clean_flights
from flightlab.operators.drift import input_drift
from flightlab.operators.stats import running_totals
from flightlab.plans.cleaning import cleaned
from flightlab.plans.deliveries import read_flight_files
from flightlab.schema import CALENDAR, CODES, FLIGHT_NAMES, MEASURES
from flightlab.session import new_work_dir, stored

#: Facts known before departure.
CATEGORIES = [*CODES, "Month", "DayOfWeek", "Hour"]
NUMBERS = ["Distance", "CRSElapsedTime"]


def known_before_departure(clean: DataFrame) -> DataFrame:
    """Year, label and the facts known before departure, categories as text."""
    rows = clean.withColumn("Hour", hour_of_hhmm("CRSDepTime"))
    return rows.select("Year", F.col("Delayed").cast("double").alias("Delayed"), *(F.col(c).cast("string").alias(c) for c in CATEGORIES),
                       *(F.col(c).cast("double").alias(c) for c in NUMBERS))


def forecast_rows(rows: DataFrame) -> LogisticRows:
    """Rows of ``known_before_departure`` ready for delay forecasts, each of all years or of some; ``group`` is the year."""
    return LogisticRows(rows, CATEGORIES, NUMBERS, "Delayed", F.col("Year"))


def fit_forecast(rows: DataFrame) -> PipelineModel:
    """An unpenalised logistic regression for ``Delayed`` with its code dictionaries, all learned from ``rows``.  Null
    and unseen categories count for nothing."""
    with LogisticRows(rows, CATEGORIES, NUMBERS, "Delayed", F.lit(0)) as table:
        return table.fit()


def area_by_group(scored: DataFrame, group: str, label: str, score: str) -> DataFrame:
    """Exact area under the ROC curve (``auc``) of each group, ties counting one half; null if a label is absent."""
    y = F.col(label) == 1
    counts = stored(scored.groupBy(group, score).agg(F.count_if(y).alias("pos"), F.count_if(~y).alias("neg")), "score-counts")
    sums = running_totals(counts, score, ["pos"], by=[group])
    step = F.col("neg").cast("double") * (F.col("pos_running") - F.col("pos") / 2)
    area = sums.groupBy(group).agg(F.sum(step).alias("area"), F.sum("pos").cast("double").alias("p"), F.sum("neg").alias("n"))
    return area.select(group, F.when((F.col("p") > 0) & (F.col("n") > 0), F.col("area") / (F.col("p") * F.col("n"))).alias("auc"))


def backtest(clean: DataFrame, threads: int = 4, model_dir: str | None = None) -> DataFrame:
    """Per Year but the first: rows trained on and tested, the delay rate, and the ``auc`` of scores by a model that has
    seen earlier years only.

    A code that earlier years lack counts for nothing.  The area is null if training or test rows hold one label only.
    Fits of several years run side by side, so that the cluster is not idle between the passes of one.  With ``model_dir``
    a model of all years is saved there, unless they hold one label only.
    """
    spark, known = clean.sparkSession, known_before_departure(clean)
    years = known.groupBy("Year").agg(F.count(F.lit(1)).alias("n"), F.sum("Delayed").alias("late")).orderBy("Year").collect()
    report, able, found = [], [], []
    before = late = 0
    for year, n, delayed in years:
        if before:
            report.append((year, before, n, delayed / n))
            if 0 < late < before:
                able.append(year)
        before, late = before + n, late + delayed
    whole = model_dir and 0 < late < before
    if able or whole:
        with forecast_rows(known) as table:
            if whole:
                save_model(table.fit(), model_dir)

            def scores(year: int) -> DataFrame:
                scored = table.fit(F.col("group") < year).transform(table.rows.where(F.col("group") == year))
                return stored(scored.select("Year", "Delayed", vector_to_array("probability")[1].alias("score")), "scores")

            with ThreadPool(threads) as pool:
                found = pool.map(scores, able)
    report = spark.createDataFrame(report, "Year int, train_rows long, test_rows long, delay_rate double")
    if not found:
        return report.withColumn("auc", F.lit(None).cast("double"))
    scored = found[0]
    for more in found[1:]:
        scored = scored.unionAll(more)
    return report.join(area_by_group(scored, "Year", "Delayed", "score"), "Year", "left")


def delay_forecast_backtest(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Test the delay forecast on each year with a model of earlier years, and save a model of all years to ``model_dir``."""
    return backtest(cleaned(spark, tables_dir), model_dir=model_dir or new_work_dir(spark, "delay-forecast"))


def model_input_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the delay-model inputs of the delivered flights are from those of the flights held."""
    delivered = clean_flights(read_flight_files(spark, tables_dir).select(*FLIGHT_NAMES))
    inputs = [*CODES, *MEASURES, *CALENDAR]
    return input_drift(cleaned(spark, tables_dir).select(*inputs), stored(delivered.select(*inputs), "delivered"), CODES, MEASURES + CALENDAR)
