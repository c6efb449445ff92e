"""Statistics over scored rows: correlations, error metrics, confusion counts, ROC.

All of these reduce a large table to a handful of numbers with one
distributed aggregation.  ROC curves are built from per-score counts: the
rows are first combined into one row per distinct score (map-side), and the
running sums over that table are a distributed prefix sum.
"""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlab.session import stored


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson correlations of ``cols`` as (col_a, col_b, corr) rows; null for a constant column
    and wherever there are fewer than two rows.

    MLlib accumulates the k x k Gram matrix with one tree aggregation over
    dense row vectors (BLAS per row, one matrix per task); only the k x k
    result reaches the driver and becomes k*k rows.
    """
    vectors = VectorAssembler(inputCols=cols, outputCol="_v", handleInvalid="error").transform(
        df.select(*[F.col(c).cast("double").alias(c) for c in cols]))
    enough = len(vectors.take(2)) == 2
    matrix = Correlation.corr(vectors, "_v", "pearson").head()[0].toArray() if enough else None
    rows = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            v = float(matrix[i, j]) if enough else float("nan")
            rows.append((a, b, None if v != v else max(-1.0, min(1.0, v))))
    return df.sparkSession.createDataFrame(rows, "col_a string, col_b string, corr double")


def regression_metrics(scored: DataFrame, label: str, prediction: str = "prediction") -> DataFrame:
    """rows, MSE, RMSE and R^2 = 1 - SSE/SST, SST around the label mean; nulls when undefined."""
    y = F.col(label).cast("double")
    err = y - F.col(prediction).cast("double")
    sums = scored.agg(F.count(F.lit(1)).alias("rows"), F.avg(err * err).alias("mse"),
                      F.sum(err * err).alias("sse"), F.var_pop(y).alias("var"))
    sst = F.col("var") * F.col("rows")
    return sums.select(
        "rows", "mse", F.sqrt("mse").alias("rmse"),
        F.when(sst > 0, 1 - F.col("sse") / sst).alias("r2"),
    )


def confusion_matrix(scored: DataFrame, label: str, prediction: str, out_label: str = "label") -> DataFrame:
    """One row per true label with the counts predicted 0 and 1 (empty cells are 0)."""
    pred = F.col(prediction).cast("double")
    return (scored.groupBy(F.col(label).cast("int").alias(out_label))
            .agg(F.count_if(pred == 0).alias("predicted_0"), F.count_if(pred == 1).alias("predicted_1")))


def classification_metrics(scored: DataFrame, label: str, prediction: str) -> DataFrame:
    """tp, fp, fn, tn, accuracy, and precision and recall of the positive class."""
    y = F.col(label).cast("double") == 1
    p = F.col(prediction).cast("double") == 1
    counts = scored.agg(F.count_if(y & p).alias("tp"), F.count_if(~y & p).alias("fp"),
                        F.count_if(y & ~p).alias("fn"), F.count_if(~y & ~p).alias("tn"))
    tp, fp, fn, tn = (F.col(c) for c in ["tp", "fp", "fn", "tn"])
    return counts.select(
        "tp", "fp", "fn", "tn",
        F.try_divide((tp + tn).cast("double"), tp + fp + fn + tn).alias("accuracy"),
        F.try_divide(tp.cast("double"), tp + fp).alias("precision"),
        F.try_divide(tp.cast("double"), tp + fn).alias("recall"),
    )


def score_counts(scored: DataFrame, label: str, score: str) -> DataFrame:
    """Positive and negative rows per distinct score."""
    y = F.col(label).cast("double") == 1
    return scored.groupBy(F.col(score).cast("double").alias("score")).agg(
        F.count_if(y).alias("pos"), F.count_if(~y).alias("neg"))


def running_totals(df: DataFrame, order: str, cols: list[str], descending: bool = True,
                   buckets: int | None = None, by: list[str] | None = None) -> DataFrame:
    """Inclusive running sums of ``cols`` in ``order`` (within each ``by`` group), plus the
    group totals ``<col>_total``.

    A distributed prefix sum.  Approximate quantiles of ``order`` cut it
    into ranges (per group); equal values always share a range.  Each range
    is summed, the range sums (a few rows per group) become offsets, and
    every range adds its offset to its own running sums, ordered within the
    range only.  No step gathers a whole group in one task, so ``order`` may
    have as many distinct values as there are rows.
    """
    n = buckets or 2 * df.sparkSession.sparkContext.defaultParallelism
    x = F.col(order).cast("double")
    cut_points = F.array_sort(F.array_distinct(F.percentile_approx(x, [i / n for i in range(1, n)], 10 * n)))

    def range_of(cuts):
        # Number of cut points below the value: equal values share a range.
        return F.coalesce(F.size(F.filter(cuts, lambda c: c < F.col(order).cast("double"))), F.lit(0))

    if by:
        # Cut points per group: one small row per group, joined back by the group key.
        cuts = df.groupBy(*by).agg(cut_points.alias("_cuts"))
        ranged = df.join(cuts, by).withColumn("_range", range_of(F.col("_cuts"))).drop("_cuts")
    else:
        # One array of cut points as a scalar subquery, computed in the same plan.
        ranged = (df.withColumn("_cuts", df.agg(cut_points).scalar())
                  .withColumn("_range", range_of(F.col("_cuts"))).drop("_cuts"))
    group = list(by or [])
    sums = ranged.groupBy(*group, "_range").agg(*[F.sum(c).alias(f"_s_{c}") for c in cols])
    by_range = F.desc("_range") if descending else F.asc("_range")
    before = Window.partitionBy(*group).orderBy(by_range).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group)
    # A few rows per group: these windows order range sums, not rows.
    offsets = sums.select(*group, "_range",
                          *[F.coalesce(F.sum(f"_s_{c}").over(before), F.lit(0)).alias(f"_o_{c}") for c in cols],
                          *[F.sum(f"_s_{c}").over(whole).alias(f"{c}_total") for c in cols])
    key = F.desc(order) if descending else F.asc(order)
    inside = (Window.partitionBy(*group, "_range").orderBy(key)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = ranged.join(offsets, [*group, "_range"])
    return running.select(*df.columns, *[(F.sum(c).over(inside) + F.col(f"_o_{c}")).alias(f"{c}_running")
                                         for c in cols], *[f"{c}_total" for c in cols])


def _cumulative(counts: DataFrame) -> DataFrame:
    """Positives and negatives at or above each score (tp, fp) and the totals (P, N)."""
    cum = running_totals(counts, "score", ["pos", "neg"], descending=True)
    return cum.select("score", "pos", "neg", F.col("pos_running").alias("tp"), F.col("neg_running").alias("fp"),
                      F.col("pos_total").alias("P"), F.col("neg_total").alias("N"))


def roc_curve(scored: DataFrame, label: str, score: str) -> DataFrame:
    """(threshold, fpr, tpr) for every distinct score t (rows with score >= t are positive),
    plus the (0, 0) point at the largest score + 1."""
    counts = stored(score_counts(scored, label, score), "score-counts")
    cum = _cumulative(counts)
    points = cum.select(F.col("score").alias("threshold"),
                        F.try_divide(F.col("fp").cast("double"), F.col("N")).alias("fpr"),
                        F.try_divide(F.col("tp").cast("double"), F.col("P")).alias("tpr"))
    top = counts.agg(F.max("score").alias("s"), F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    origin = top.filter(F.col("s").isNotNull()).select(
        (F.col("s") + 1).alias("threshold"),
        F.when(F.col("N") > 0, F.lit(0.0)).alias("fpr"),
        F.when(F.col("P") > 0, F.lit(0.0)).alias("tpr"))
    return points.unionByName(origin)


def area_under_roc(scored: DataFrame, label: str, score: str) -> DataFrame:
    """Exact trapezoid area under the ROC curve (ties count one half); null if a class is absent."""
    cum = _cumulative(stored(score_counts(scored, label, score), "score-counts"))
    # Each score step adds neg * (positives strictly above) + neg * pos / 2.
    neg = F.col("neg").cast("double")
    step = neg * (F.col("tp") - F.col("pos")) + neg * F.col("pos") / 2.0
    area = cum.agg(F.sum(step).alias("a"), F.first("P").alias("P"), F.first("N").alias("N"))
    return area.select(F.when((F.col("P") > 0) & (F.col("N") > 0),
                              F.col("a") / (F.col("P").cast("double") * F.col("N"))).alias("auc"))


def area_under_roc_binned(scored: DataFrame, label: str, score: str, bins: int = 1000) -> DataFrame:
    """Area under a ROC curve of at most ``bins`` thresholds, cut at approximate score quantiles.

    One sketch pass finds the cut points (at most ``bins`` numbers reach the
    driver), one aggregation counts rows per bin; no step sorts the rows.
    """
    probs = [i / bins for i in range(1, bins)]
    s = F.col(score).cast("double")
    found = scored.agg(F.percentile_approx(s, probs, 10 * bins).alias("c")).head()[0]
    edges = sorted(set(found or []))
    if not edges:
        return area_under_roc(scored, label, score)
    bucketizer = Bucketizer(splits=[float("-inf")] + edges + [float("inf")], inputCol="_s", outputCol="_bin",
                            handleInvalid="keep")
    binned = bucketizer.transform(scored.select(s.alias("_s"), F.col(label)))
    return area_under_roc(binned, label, "_bin")


def evaluator_auc(scored: DataFrame, label: str, raw: str = "rawPrediction", bins: int = 1000) -> float:
    """MLlib's binned area under ROC (for model scores in a rawPrediction column)."""
    ev = BinaryClassificationEvaluator(labelCol=label, rawPredictionCol=raw, metricName="areaUnderROC",
                                       numBins=bins)
    return ev.evaluate(scored)
