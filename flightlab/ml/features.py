"""Feature encoding for the duration and delay models, as MLlib pipelines.

Three layouts are used (the code columns are carrier, origin and destination):

* duration: codes one-hot with the least frequent value dropped (k-1 slots
  each), then nine plain numbers;
* delay, all one-hot: codes one-hot with k slots each, then ten numeric
  columns one-hot by value (width = largest value + 1);
* delay, mixed: codes and calendar parts one-hot with an extra slot for null
  or unseen values (last slot dropped), then six plain measures.

Code dictionaries are learned by ``StringIndexer`` (one aggregation; only the
dictionaries reach the driver) and saved with the model, so a saved model
can score new rows: a null or unseen code always maps to an all-zero block.
Vectors stay sparse throughout.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler, VectorSlicer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlab.operators.profiling import value_counts
from flightlab.schema import CALENDAR, CODES, DURATION_NUMERIC, MEASURES

ONEHOT_NUMERIC = MEASURES + CALENDAR


def _idx(c: str) -> str:
    return f"{c}_idx"


def _vec(c: str) -> str:
    return f"{c}_vec"


@dataclass
class Encoded:
    """A fitted encoder, the name of every vector slot, and the encoded rows."""

    model: PipelineModel
    slots: list[str]
    rows: DataFrame


def _indexer(cols: list[str]) -> StringIndexer:
    # Frequency order, ties by value; null and unseen values get index k.
    return StringIndexer(inputCols=cols, outputCols=[_idx(c) for c in cols],
                         stringOrderType="frequencyDesc", handleInvalid="keep")


def _code_slots(model, cols: list[str], drop_least: bool, extra: bool) -> list[str]:
    names = []
    for c, labels in zip(cols, model.labelsArray):
        values = list(labels[:-1] if drop_least else labels)
        names += [f"{c}={v}" for v in values] + ([f"{c}=<other>"] if extra else [])
    return names


def fit_duration_features(df: DataFrame, out: str = "features") -> Encoded:
    """Fit the duration layout: k-1 one-hot slots per code, then the nine numbers."""
    vecs = [_vec(c) for c in CODES]
    stages = [_indexer(CODES),
              OneHotEncoder(inputCols=[_idx(c) for c in CODES], outputCols=vecs, dropLast=True),
              VectorAssembler(inputCols=vecs + DURATION_NUMERIC, outputCol="_all")]
    fitted = Pipeline(stages=stages).fit(df)
    indexer = fitted.stages[0]
    sizes = [len(labels) for labels in indexer.labelsArray]
    # The encoder keeps a slot for every seen value (the null/unseen index is the
    # dropped one); drop each block's least frequent slot as well.
    keep, start = [], 0
    for k in sizes:
        keep += list(range(start, start + k - 1))
        start += k
    keep += list(range(start, start + len(DURATION_NUMERIC)))
    slicer = VectorSlicer(inputCol="_all", outputCol=out, indices=keep)
    model = PipelineModel(stages=fitted.stages + [slicer])
    slots = _code_slots(indexer, CODES, drop_least=True, extra=False) + DURATION_NUMERIC
    return Encoded(model, slots, model.transform(df).drop("_all", *[_idx(c) for c in CODES], *vecs))


def fit_delay_onehot_features(df: DataFrame, out: str = "features") -> Encoded:
    """Fit the all-one-hot delay layout: k slots per code, value slots for ten numbers.

    The ten numeric columns must hold non-negative whole numbers when fitted;
    at scoring, values outside the fitted range encode as all zeros.
    """
    code_vecs = [_vec(c) for c in CODES]
    num_vecs = [_vec(c) for c in ONEHOT_NUMERIC]
    stages = [_indexer(CODES),
              OneHotEncoder(inputCols=[_idx(c) for c in CODES], outputCols=code_vecs, dropLast=True),
              OneHotEncoder(inputCols=ONEHOT_NUMERIC, outputCols=num_vecs, dropLast=True, handleInvalid="keep"),
              VectorAssembler(inputCols=code_vecs + num_vecs, outputCol=out)]
    model = Pipeline(stages=stages).fit(df)
    sizes = model.stages[2].categorySizes
    slots = _code_slots(model.stages[0], CODES, drop_least=False, extra=False)
    slots += [f"{c}={v}" for c, m in zip(ONEHOT_NUMERIC, sizes) for v in range(m)]
    return Encoded(model, slots, model.transform(df).drop(*[_idx(c) for c in CODES], *code_vecs, *num_vecs))


def fit_delay_mixed_features(df: DataFrame, out: str = "features") -> Encoded:
    """Fit the mixed delay layout: tolerant one-hot codes and calendar, plain measures."""
    onehot_in = [_idx(c) for c in CODES] + CALENDAR
    onehot_out = [_vec(c) for c in CODES + CALENDAR]
    stages = [_indexer(CODES),
              OneHotEncoder(inputCols=onehot_in, outputCols=onehot_out, dropLast=True, handleInvalid="keep"),
              VectorAssembler(inputCols=onehot_out + MEASURES, outputCol=out)]
    model = Pipeline(stages=stages).fit(df)
    sizes = model.stages[1].categorySizes
    slots = []
    for c, labels, size in zip(CODES, model.stages[0].labelsArray, sizes[:3]):
        slots += [f"{c}={v}" for v in labels] + [f"{c}=<other>"] * (size - len(labels))
    slots += [f"{c}={v}" for c, m in zip(CALENDAR, sizes[3:]) for v in range(m)] + MEASURES
    return Encoded(model, slots, model.transform(df).drop(*[_idx(c) for c in CODES], *onehot_out))


def codes_present(df: DataFrame) -> DataFrame:
    """Rows whose three code columns are all non-null."""
    return df.filter(F.col(CODES[0]).isNotNull() & F.col(CODES[1]).isNotNull() & F.col(CODES[2]).isNotNull())


def onehot_ready(df: DataFrame) -> DataFrame:
    """Rows usable by the all-one-hot layout: codes present, no negative numeric input."""
    return codes_present(df).filter(F.least(*[F.col(c) for c in ONEHOT_NUMERIC]) >= 0)


def category_dictionary(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """(column, value, count, index) per code value, most frequent first (ties by value),
    plus one row per column for null and unseen values with index k.

    Counts are aggregated before the ranking window, which therefore orders
    distinct values only.
    """
    cols = CODES if cols is None else cols
    counts = value_counts(df, cols).withColumnRenamed("cnt", "count")
    seen = counts.filter(F.col("value").isNotNull())
    order = Window.partitionBy("column").orderBy(F.desc("count"), F.asc("value"))
    ranked = seen.withColumn("index", (F.row_number().over(order) - 1).cast("int"))
    per_col = counts.groupBy("column").agg(
        F.count("value").cast("int").alias("index"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("count"))), F.lit(0)).cast("bigint").alias("count"))
    unseen = per_col.select("column", F.lit(None).cast("string").alias("value"), "count", "index")
    return ranked.select("column", "value", "count", "index").unionByName(unseen)


def feature_layout(df: DataFrame) -> DataFrame:
    """(feature_set, input, first_slot, width) of the duration and all-one-hot delay layouts.

    Each layout learns its widths from the rows it can use (``codes_present``, ``onehot_ready``), and has none without any.
    """
    coded = F.col(CODES[0]).isNotNull() & F.col(CODES[1]).isNotNull() & F.col(CODES[2]).isNotNull()
    ready = coded & (F.least(*[F.col(c) for c in ONEHOT_NUMERIC]) >= 0)
    x = df.agg(*[F.count_distinct(F.when(test, F.col(c))).alias(f"{name}_{c}") for name, test in (("coded", coded), ("ready", ready)) for c in CODES],
               *[F.max(F.when(ready, F.col(c))).alias(c) for c in ONEHOT_NUMERIC]).head()
    layouts = {}
    if x[f"coded_{CODES[0]}"]:
        layouts["duration"] = [(c, x[f"coded_{c}"] - 1) for c in CODES] + [(c, 1) for c in DURATION_NUMERIC]
    if x[f"ready_{CODES[0]}"]:
        layouts["delay_onehot"] = [(c, x[f"ready_{c}"]) for c in CODES] + [(c, int(x[c]) + 1) for c in ONEHOT_NUMERIC]
    rows = []
    for feature_set, widths in layouts.items():
        first = 0
        for name, width in widths:
            rows.append((feature_set, name, first, width))
            first += width
    return df.sparkSession.createDataFrame(rows, "feature_set string, input string, first_slot int, width int")
