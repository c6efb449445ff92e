"""Model jobs: feature layouts, duration regressions, delay classifiers and batch scoring.

Each job has a form over a cleaned-flights DataFrame (``*_on``) and a form
over the tables folder, which reads and cleans the flights first.  Saved
models are whole pipelines (code dictionaries, encoders and the fitted
model), written under ``model_dir`` and replaced on every save.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlab.ml import features as feat
from flightlab.ml import models as ml
from flightlab.operators import sampling, stats
from flightlab.operators.cleaning import select_columns
from flightlab.plans.cleaning import CLEAN_FLIGHTS_SQL, cleaned
from flightlab.schema import CLEAN_NAMES, CODES
from flightlab.session import new_work_dir, small_result

DURATION_LABEL = "ActualElapsedTime"
DELAY_LABEL = "Delayed"
SPLIT_SEED = 7
SAMPLE_SEED = 43
ROC_SPLIT_SEED = 44


_C = f"({CLEAN_FLIGHTS_SQL})"
_ONEHOT = ["Distance", "TaxiIn", "TaxiOut", "AirTime", "ActualElapsedTime", "CRSElapsedTime",
           "Year", "Month", "DayofMonth", "DayOfWeek"]

CATEGORY_DICTIONARY_SQL = f"""
WITH l AS (FROM (SELECT UniqueCarrier, Origin, Dest FROM {_C})
           UNPIVOT INCLUDE NULLS (value FOR "column" IN (UniqueCarrier, Origin, Dest))),
g AS (SELECT "column", value, count(*) AS count FROM l GROUP BY "column", value)
SELECT "column", value, count,
       CAST(row_number() OVER (PARTITION BY "column" ORDER BY count DESC, value) - 1 AS INTEGER) AS index
FROM g WHERE value IS NOT NULL
UNION ALL
SELECT "column", NULL, coalesce(sum(count) FILTER (WHERE value IS NULL), 0)::BIGINT, CAST(count(value) AS INTEGER)
FROM g GROUP BY "column" """

_WIDTHS = " UNION ALL ".join(
    [f"SELECT 'duration' AS feature_set, {i} AS pos, '{c}' AS input, k_{c} - 1 AS width FROM k"
     for i, c in enumerate(["UniqueCarrier", "Origin", "Dest"])]
    + [f"SELECT 'duration', {i + 3}, '{c}', 1 FROM k" for i, c in enumerate(
        ["AirTime", "ArrDelay", "TaxiIn", "TaxiOut", "CarrierDelay", "WeatherDelay", "NASDelay", "SecurityDelay",
         "LateAircraftDelay"])]
    + [f"SELECT 'delay_onehot', {i}, '{c}', k_{c} FROM m" for i, c in enumerate(["UniqueCarrier", "Origin", "Dest"])]
    + [f"SELECT 'delay_onehot', {i + 3}, '{c}', m_{c} + 1 FROM m" for i, c in enumerate(_ONEHOT)]
)
_DISTINCT = ", ".join(f"count(DISTINCT {c}) AS k_{c}" for c in ("UniqueCarrier", "Origin", "Dest"))
FEATURE_LAYOUT_SQL = f"""
WITH c AS (SELECT * FROM {_C} WHERE UniqueCarrier IS NOT NULL AND Origin IS NOT NULL AND Dest IS NOT NULL),
k AS (SELECT {_DISTINCT} FROM c HAVING count(*) > 0),
m AS (SELECT {_DISTINCT}, {", ".join(f"CAST(max({c}) AS BIGINT) AS m_{c}" for c in _ONEHOT)} FROM c
      WHERE least({", ".join(_ONEHOT)}) >= 0 HAVING count(*) > 0),
w AS ({_WIDTHS})
SELECT feature_set, input,
       CAST(coalesce(sum(width) OVER (PARTITION BY feature_set ORDER BY pos
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS INTEGER) AS first_slot,
       CAST(width AS INTEGER) AS width
FROM w"""


# --- dictionaries and layouts --------------------------------------------------

def category_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index dictionaries of the carrier, origin and destination codes."""
    return feat.category_dictionary(cleaned(spark, tables_dir))


def feature_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slot layout of the duration and all-one-hot delay vectors."""
    return feat.feature_layout(cleaned(spark, tables_dir))


def duration_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned flights with their duration feature vector."""
    return feat.fit_duration_features(cleaned(spark, tables_dir)).rows


def delay_features_onehot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned flights usable by the all-one-hot layout, with their delay feature vector."""
    return feat.fit_delay_onehot_features(feat.onehot_ready(cleaned(spark, tables_dir))).rows


def delay_features_mixed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarter sample of model inputs with the mixed delay feature vector."""
    sample = sampling.sample_rows(select_columns(cleaned(spark, tables_dir)), 0.25, SAMPLE_SEED)
    return feat.fit_delay_mixed_features(sample).rows


# --- duration regressions ------------------------------------------------------

def _coefficient_rows(spark: SparkSession, pairs: list[tuple[str, float]]) -> DataFrame:
    return spark.createDataFrame(pairs, "term string, coefficient double")


def duration_coefficients_on(clean: DataFrame) -> DataFrame:
    """OLS coefficients of elapsed time on the duration features over all rows with codes."""
    enc = feat.fit_duration_features(feat.codes_present(clean))
    data = ml.persisted(enc.rows.select("features", DURATION_LABEL))
    try:
        model = ml.fit_linear(data, DURATION_LABEL)
    finally:
        data.unpersist()
    return _coefficient_rows(clean.sparkSession, ml.coefficients(model, enc.slots))


def duration_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares duration coefficients, one row per term."""
    return duration_coefficients_on(cleaned(spark, tables_dir))


def _duration_split(clean: DataFrame, seed: int):
    enc = feat.fit_duration_features(feat.codes_present(clean))
    data = ml.persisted(sampling.assign_split(enc.rows.select("features", DURATION_LABEL),
                                              {"train": 0.8, "test": 0.2}, seed))
    return enc, data


def _test_metrics(scored: DataFrame, prefix: str = "") -> DataFrame:
    err = F.col(DURATION_LABEL).cast("double") - F.col("prediction")
    test = F.col("split") == "test"
    y = F.when(test, F.col(DURATION_LABEL).cast("double"))
    sums = scored.agg(F.count_if(F.col("split") == "train").alias("train_rows"),
                      F.count_if(test).alias("test_rows"),
                      F.avg(F.when(test, err * err)).alias("mse"),
                      F.sum(F.when(test, err * err)).alias("sse"),
                      (F.var_pop(y) * F.count(y)).alias("sst"))
    return sums.select("train_rows", "test_rows", F.col("mse").alias(f"{prefix}mse"),
                       F.sqrt("mse").alias(f"{prefix}rmse"),
                       F.when(F.col("sst") > 0, 1 - F.col("sse") / F.col("sst")).alias(f"{prefix}r2"))


def duration_model_on(clean: DataFrame, model_dir: str, seed: int = SPLIT_SEED) -> DataFrame:
    """Holdout regression of elapsed time; saves the pipeline and returns test-set error."""
    enc, data = _duration_split(clean, seed)
    try:
        model = ml.fit_linear(data.filter(F.col("split") == "train"), DURATION_LABEL)
        ml.save_model(PipelineModel(stages=enc.model.stages + [model]), model_dir)
        return small_result(_test_metrics(model.transform(data)))
    finally:
        data.unpersist()


def duration_model(spark: SparkSession, tables_dir: str, model_dir: str | None = None,
                   seed: int = SPLIT_SEED) -> DataFrame:
    """Holdout duration regression; the pipeline is saved to ``model_dir``."""
    return duration_model_on(cleaned(spark, tables_dir), model_dir or new_work_dir(spark, "duration-model"), seed)


def duration_model_tuned_on(clean: DataFrame, model_dir: str, seed: int = SPLIT_SEED,
                            parallelism: int = 4) -> DataFrame:
    """Grid-search penalised regressions by 3-fold RMSE on the training part, refit the best
    on all training rows, save it, and report every grid point with the best one's test error."""
    enc, data = _duration_split(clean, seed)
    try:
        train = data.filter(F.col("split") == "train")
        points, best, model = ml.cross_validate(train, DURATION_LABEL, parallelism=parallelism)
        ml.save_model(PipelineModel(stages=enc.model.stages + [model]), model_dir)
        test = _test_metrics(model.transform(data)).head()
    finally:
        data.unpersist()
    rows = [(reg, mix, cv, i == best,
             test["mse"] if i == best else None, test["rmse"] if i == best else None,
             test["r2"] if i == best else None)
            for i, (reg, mix, cv) in enumerate(points)]
    return clean.sparkSession.createDataFrame(
        rows, "reg_param double, elastic_net_param double, cv_rmse double, best boolean, "
              "test_mse double, test_rmse double, test_r2 double")


def duration_model_tuned(spark: SparkSession, tables_dir: str, model_dir: str | None = None,
                         seed: int = SPLIT_SEED) -> DataFrame:
    """Cross-validated grid search of penalised duration regressions; the best is saved."""
    return duration_model_tuned_on(cleaned(spark, tables_dir),
                                   model_dir or new_work_dir(spark, "duration-model-tuned"), seed)


def elastic_net_grid_on(clean: DataFrame) -> DataFrame:
    """The twelve ridge, mixed and lasso fits of the tuning grid on all rows, as coefficients."""
    enc = feat.fit_duration_features(feat.codes_present(clean))
    data = ml.persisted(enc.rows.select("features", DURATION_LABEL))
    rows = []
    try:
        for reg in ml.REG_PARAMS:
            for mix in ml.ELASTIC_NET_PARAMS:
                model = ml.fit_linear(data, DURATION_LABEL, reg=reg, l1_ratio=mix)
                rows += [(reg, mix, term, value) for term, value in ml.coefficients(model, enc.slots)]
    finally:
        data.unpersist()
    return clean.sparkSession.createDataFrame(
        rows, "reg_param double, elastic_net_param double, term string, coefficient double")


def elastic_net_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coefficients of the twelve penalised duration fits on all rows."""
    return elastic_net_grid_on(cleaned(spark, tables_dir))


# --- delay classifiers ---------------------------------------------------------

def left_out_counts(clean: DataFrame) -> DataFrame:
    """How many rows each validation of the all-one-hot delay model leaves out."""
    no_code = ~(F.col(CODES[0]).isNotNull() & F.col(CODES[1]).isNotNull() & F.col(CODES[2]).isNotNull())
    negative = F.least(*[F.col(c) for c in feat.ONEHOT_NUMERIC]) < 0
    counts = clean.agg(F.count_if(no_code).alias("null_code"), F.count_if(~no_code & negative).alias("negative_value"))
    return counts.select(F.inline(F.array(
        F.struct(F.lit("null_code").alias("validation"), F.col("null_code").alias("rows_left_out")),
        F.struct(F.lit("negative_value").alias("validation"), F.col("negative_value").alias("rows_left_out")))))


def delay_model_onehot_on(clean: DataFrame, model_dir: str, seed: int = SPLIT_SEED) -> DataFrame:
    """Logistic delay classifier on the all-one-hot layout, 70/30 holdout; saves the pipeline
    with a ``validation`` table of the rows each input check left out; returns the test
    confusion matrix."""
    enc = feat.fit_delay_onehot_features(feat.onehot_ready(clean))
    data = ml.persisted(sampling.assign_split(enc.rows.select("features", DELAY_LABEL),
                                              {"train": 0.7, "test": 0.3}, seed))
    try:
        model = ml.fit_logistic(data.filter(F.col("split") == "train"), DELAY_LABEL)
        ml.save_model(PipelineModel(stages=enc.model.stages + [model]), model_dir)
        left_out_counts(clean).write.parquet(f"{model_dir}/validation")
        scored = model.transform(data.filter(F.col("split") == "test"))
        return small_result(stats.confusion_matrix(scored, DELAY_LABEL, "prediction"))
    finally:
        data.unpersist()


def delay_model_onehot(spark: SparkSession, tables_dir: str, model_dir: str | None = None,
                       seed: int = SPLIT_SEED) -> DataFrame:
    """All-one-hot logistic delay classifier; returns its test confusion matrix."""
    return delay_model_onehot_on(cleaned(spark, tables_dir), model_dir or new_work_dir(spark, "delay-model"), seed)


def delay_coefficients_on(clean: DataFrame) -> DataFrame:
    """Unpenalised logistic fit on all usable rows: one coefficient per feature slot."""
    enc = feat.fit_delay_onehot_features(feat.onehot_ready(clean))
    data = ml.persisted(enc.rows.select("features", DELAY_LABEL))
    try:
        model = ml.fit_logistic(data, DELAY_LABEL)
    finally:
        data.unpersist()
    return _coefficient_rows(clean.sparkSession, ml.coefficients(model, enc.slots))


def delay_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coefficients of the all-one-hot logistic delay model, one per slot."""
    return delay_coefficients_on(cleaned(spark, tables_dir))


def delay_model_roc_on(clean: DataFrame, seed: int = ROC_SPLIT_SEED) -> DataFrame:
    """Mixed-feature classifier on the quarter sample: training ROC points and test AUC."""
    sample = sampling.sample_rows(select_columns(clean), 0.25, SAMPLE_SEED)
    enc = feat.fit_delay_mixed_features(sample)
    data = ml.persisted(sampling.assign_split(enc.rows.select("features", DELAY_LABEL),
                                              {"train": 0.7, "test": 0.3}, seed))
    try:
        model = ml.fit_logistic(data.filter(F.col("split") == "train"), DELAY_LABEL)
        roc = small_result(model.summary.roc.select(F.col("FPR").alias("fpr"), F.col("TPR").alias("tpr")))
        auc = stats.evaluator_auc(model.transform(data.filter(F.col("split") == "test")), DELAY_LABEL)
    finally:
        data.unpersist()
    return roc.withColumn("test_auc", F.lit(float(auc)))


def delay_model_roc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mixed-feature classifier on the quarter sample: training ROC and test AUC."""
    return delay_model_roc_on(cleaned(spark, tables_dir))


# --- batch scoring -------------------------------------------------------------

def score_durations_on(clean: DataFrame, model_dir: str) -> DataFrame:
    """Cleaned rows with the saved duration model's predicted elapsed minutes."""
    model = ml.load_model(model_dir)
    return model.transform(clean).select(*CLEAN_NAMES, "prediction")


def score_durations(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Score with the model saved in ``model_dir``; without one, train and save it first."""
    clean = cleaned(spark, tables_dir)
    if model_dir is None:
        model_dir = new_work_dir(spark, "duration-model")
        duration_model_on(clean, model_dir)
    return score_durations_on(clean, model_dir)


def score_delays_on(clean: DataFrame, model_dir: str) -> DataFrame:
    """Cleaned rows with the saved delay model's probability of delay and 0/1 prediction."""
    model = ml.load_model(model_dir)
    scored = ml.with_probability(model.transform(clean))
    return scored.select(*CLEAN_NAMES, "probability", "prediction")


def score_delays(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Score with the classifier saved in ``model_dir``; without one, train and save it first."""
    clean = cleaned(spark, tables_dir)
    if model_dir is None:
        model_dir = new_work_dir(spark, "delay-model")
        delay_model_onehot_on(clean, model_dir)
    return score_delays_on(clean, model_dir)
