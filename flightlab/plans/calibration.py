"""Delay probabilities that can be taken at their word, and what each known fact adds to them."""

from __future__ import annotations

from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlab.ml.models import save_model
from flightlab.operators.sampling import assign_split
from flightlab.plans.cleaning import cleaned
from flightlab.plans.forecast import CATEGORIES, NUMBERS, area_by_group, fit_forecast, forecast_rows, known_before_departure
from flightlab.session import new_work_dir, stored

SPLIT = {"train": 0.7, "calibrate": 0.15, "test": 0.15}


def fit_calibrated(train: DataFrame, held_out: DataFrame) -> PipelineModel:
    """The delay forecast of ``train`` with a further column ``calibrated``: the never-falling function of its
    probability that is closest to ``Delayed`` over the held-out rows.

    Rows of equal probability are combined first, and each partition pools its neighbours before the last pooling.
    """
    forecast = fit_forecast(train)
    scored = forecast.transform(held_out).select(vector_to_array("probability")[1].alias("score"), "Delayed")
    points = scored.groupBy("score").agg(F.avg("Delayed").alias("late"), F.count(F.lit(1)).cast("double").alias("flights"))
    steps = IsotonicRegression(featuresCol="score", labelCol="late", weightCol="flights", predictionCol="calibrated").fit(points)
    return PipelineModel(stages=[*forecast.stages, steps.setFeaturesCol("probability").setFeatureIndex(1)])


def reliability(scored: DataFrame, stages: list[str]) -> DataFrame:
    """Per stage and tenth of its probability: flights, their mean probability and the share of them that was late."""
    each = F.explode(F.array(*[F.struct(F.lit(s).alias("stage"), F.col(s).alias("p")) for s in stages])).alias("x")
    rows = scored.select("Delayed", each).select("Delayed", "x.*").withColumn("bin", F.least(F.floor(F.col("p") * 10), F.lit(9)).cast("int"))
    # A mean of equal numbers may round to outside of them.
    mean = F.greatest(F.min("p"), F.least(F.max("p"), F.avg("p")))
    return rows.groupBy("stage", "bin").agg(F.count(F.lit(1)).alias("flights"), mean.alias("mean_probability"), F.avg("Delayed").alias("delay_rate"))


def calibrate(clean: DataFrame, model_dir: str, scores_dir: str, seed: int = 17) -> DataFrame:
    """Fit on 70 % of the flights, calibrate on 15 % and show on the rest how well raw and calibrated probabilities hold.

    Saves the model with its dictionaries and calibration to ``model_dir``, replacing an earlier one, and writes the test
    rows with both probabilities to ``scores_dir``.  Without rows to train or calibrate on there is no model and no result.
    """
    # The draw is written down, so that a lost executor cannot move rows between the parts.
    rows = stored(assign_split(known_before_departure(clean), SPLIT, seed), "split-flights")
    part = lambda name: rows.where(F.col("split") == name).drop("split")
    if not part("train").take(1) or not part("calibrate").take(1):
        return reliability(part("test").where("false").selectExpr("*", "0d AS raw", "0d AS calibrated"), ["raw", "calibrated"])
    model = fit_calibrated(part("train"), part("calibrate"))
    save_model(model, model_dir)
    scored = model.transform(part("test")).withColumn("raw", vector_to_array("probability")[1])
    scored.select("Year", *CATEGORIES, *NUMBERS, "Delayed", "raw", "calibrated").write.parquet(scores_dir)
    return reliability(rows.sparkSession.read.parquet(scores_dir), ["raw", "calibrated"])


def calibrated_delays(spark: SparkSession, tables_dir: str, model_dir: str | None = None, scores_dir: str | None = None) -> DataFrame:
    """Calibrated delay probabilities of the cleaned flights, and their reliability on unseen ones."""
    return calibrate(cleaned(spark, tables_dir), model_dir or new_work_dir(spark, "calibrated-delays"),
                     scores_dir or new_work_dir(spark, "calibrated-scores"))


def drivers(clean: DataFrame, threads: int = 4) -> DataFrame:
    """Per fact known before departure: the area under the ROC curve of forecasts for the latest year with all facts
    (``auc``) and without this one (``auc_without``).

    All fits see earlier years only.  Both areas are null if either side has one label only; with a single year there are
    no rows.
    """
    spark, known = clean.sparkSession, known_before_departure(clean)
    facts = {("CRSDepHour" if c == "Hour" else c): c for c in [*CATEGORIES, *NUMBERS]}
    years = known.where("Year is not null").groupBy("Year").agg(F.count(F.lit(1)).alias("n"), F.sum("Delayed").alias("late")).orderBy("Year").collect()
    report = lambda areas: spark.createDataFrame([(f, areas.get(""), areas.get(f)) for f in facts if len(years) > 1],
                                                 "feature string, auc double, auc_without double")
    if not 0 < sum(y["late"] for y in years[:-1]) < sum(y["n"] for y in years[:-1]):
        return report({})
    latest = years[-1]["Year"]
    with forecast_rows(known) as table:
        def scores(left_out: str) -> DataFrame:
            model = table.fit(F.col("group") < latest, without=facts.get(left_out))
            scored = model.transform(table.rows.where(F.col("group") == latest))
            return stored(scored.select(F.lit(left_out).alias("feature"), "Delayed", vector_to_array("probability")[1].alias("score")), "scores")

        with ThreadPool(threads) as pool:
            found = pool.map(scores, ["", *facts])
    return report(dict(area_by_group(reduce(DataFrame.unionAll, found), "feature", "Delayed", "score").collect()))


def delay_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each fact known before departure adds to the delay forecast of the latest year."""
    return drivers(cleaned(spark, tables_dir))
