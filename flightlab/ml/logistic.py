"""Logistic regressions of categories and numbers that take few passes over their rows.

Newton's method needs three to six passes where a gradient method needs about a hundred.  Rows are packed into numpy
blocks once and serve any number of fits, over all of them or some groups.  Each pass adds up one curvature matrix per
task, so the size of what moves depends on the number of categories, not on that of the rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.linalg import DenseMatrix, Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlab.ml.models import GRAM_SLOTS, persisted

#: Rows that are packed at a time, about.
BLOCK_ROWS = 1_000_000
#: Rows of a block that are added up at a time, so that they stay in the processor's cache.
STEP_ROWS = 1 << 15


def fit_encoder(rows: DataFrame, categories: list[str], numbers: list[str]) -> PipelineModel:
    """Dictionaries of the categories and the vector ``features``: a slot per known value, then the numbers.  Null and
    unseen values have no slot."""
    indexed, encoded = [f"{c}_index" for c in categories], [f"{c}_slots" for c in categories]
    return Pipeline(stages=[
        StringIndexer(inputCols=categories, outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, dropLast=True),
        VectorAssembler(inputCols=[*encoded, *numbers], outputCol="features")]).fit(rows)


def pack(batches: Iterator[pa.RecordBatch], categories: int) -> Iterator[pa.RecordBatch]:
    """Blocks of one group each from (group, label, category indexes, numbers)."""
    def blocks(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        group, label, *columns = (np.concatenate([b.column(i).to_numpy(zero_copy_only=False) for b in held]) for i in range(held[0].num_columns))
        order = np.argsort(group, kind="stable")
        parts = np.split(order, np.flatnonzero(np.diff(group[order])) + 1)
        join = lambda some, part, kind: np.array([c[part] for c in some], kind).tobytes()
        return pa.RecordBatch.from_arrays([
            pa.array([int(group[p[0]]) for p in parts], pa.int32()), pa.array([join([label], p, "u1") for p in parts], pa.binary()),
            pa.array([join(columns[:categories], p, "u2") for p in parts], pa.binary()),
            pa.array([join(columns[categories:], p, "f8") for p in parts], pa.binary())], ["group", "label", "indexes", "numbers"])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows:
            held.append(batch)
        if sum(b.num_rows for b in held) >= BLOCK_ROWS:
            yield blocks(held)
            held = []
    if held:
        yield blocks(held)


def add_up(batches: Iterator[pa.RecordBatch], weights: np.ndarray, sizes: list[int], curved: bool) -> Iterator[pa.RecordBatch]:
    """One row for all blocks of a task: the negative gradient of the log loss at ``weights`` by column (constant, numbers,
    then ``sizes`` slots per category), the loss and, if ``curved``, the upper triangle of its curvature by pairs of columns."""
    width, dense = len(weights), len(weights) - sum(sizes)
    slots = [slice(start, start + size) for start, size in zip(accumulate(sizes, initial=dense), sizes)]
    slope, total = np.zeros(width + 1), np.zeros((width, width) if curved else (0, 0))
    for batch in batches:
        for label, indexes, numbers in zip(*(batch.column(i) for i in range(3))):
            labels = np.frombuffer(label.as_buffer(), "u1")
            places = np.frombuffer(indexes.as_buffer(), "u2").reshape(len(sizes), -1)
            values = np.frombuffer(numbers.as_buffer(), "f8").reshape(dense - 1, -1)
            for start in range(0, len(labels), STEP_ROWS):
                part = slice(start, start + STEP_ROWS)
                late, index = labels[part], places[:, part].astype(np.intp)
                plain = np.vstack([np.ones(len(late)), values[:, part]])
                margin = weights[:dense] @ plain
                for place, i in zip(slots, index):
                    margin += weights[place][i]
                small = np.exp(-np.abs(margin))
                rest = late - np.where(margin > 0, 1, small) / (1 + small)
                slope[width] += (np.log1p(small) + np.maximum(margin, 0) - late * margin).sum()
                slope[:dense] += plain @ rest
                for place, i, size in zip(slots, index, sizes):
                    slope[place] += np.bincount(i, rest, size)
                if curved:
                    bend = small / (1 + small) ** 2
                    bent = plain * bend
                    total[:dense, :dense] += bent @ plain.T
                    for place, i, size in zip(slots, index, sizes):
                        for row, x in enumerate(bent):
                            total[row, place] += np.bincount(i, x, size)
                    for a, b in combinations(range(len(sizes)), 2):
                        pairs = np.bincount(index[a] * sizes[b] + index[b], bend, sizes[a] * sizes[b])
                        total[slots[a], slots[b]] += pairs.reshape(sizes[a], sizes[b])
    if curved:
        for place in slots:
            np.fill_diagonal(total[place, place], total[0, place])
    sums = np.concatenate([slope, total[np.triu_indices(len(total))]])
    yield pa.RecordBatch.from_arrays([pa.array([sums.tobytes()], pa.binary())], ["sums"])


def newton(sums: Callable[[np.ndarray, bool], tuple[np.ndarray, np.ndarray]], free: np.ndarray, tol: float = 1e-7, passes: int = 40) -> np.ndarray:
    """The weights of least log loss.  Those not ``free``, and those of columns with one value only, stay zero.

    Where several weights fit equally well, as the slots of a category add up to a constant, the smallest are taken, each
    in units of its column's deviation.  The last step is taken when it promises less than ``tol`` of the loss.  After a
    step of less than 0.1 % the curvature has hardly changed and is kept, as long as steps shrink fast.
    """
    weights = last = np.zeros(len(free))
    least, basis, curved = np.inf, None, True
    for _ in range(passes):
        slope, bend = sums(weights, curved)
        slope, loss = slope[:-1], slope[-1]
        if not np.isfinite(loss):
            raise ValueError("labels and numbers must be finite and not null")
        if loss > least * (1 + 1e-12):
            weights, curved = (weights + last) / 2, True
            continue
        if basis is None:
            # All rows bend alike at zero, so this matrix has the means and deviations of the columns.
            mean = bend[0] / bend[0, 0]
            spread = bend.diagonal() / bend[0, 0] - mean ** 2
            used = np.flatnonzero(free & (spread > 1e-12 * np.maximum(mean ** 2, 1e-300)))
            basis = np.zeros((len(free), len(used) + 1))
            basis[0, 0] = 1
            basis[used, np.arange(len(used)) + 1] = 1 / np.sqrt(spread[used])
            basis[0, 1:] = -mean[used] / np.sqrt(spread[used])
            gain = np.inf
        if curved:
            scaled = basis.T @ bend @ basis
            scaled += 1e-9 * scaled[0, 0] * np.eye(len(scaled))
        downhill = basis.T @ slope
        step = np.linalg.solve(scaled, downhill)
        before, gain = gain, step @ downhill / 2
        least, last, curved = loss, weights, gain > min(1e-3 * loss, before / 10)
        weights = weights + basis @ step
        if gain <= tol * loss:
            break
    return weights


def logistic_model(spark: SparkSession, label: str, coefficients: np.ndarray, intercept: float) -> LogisticRegressionModel:
    """An MLlib model with these very coefficients: a fit that may choose no others."""
    wanted, constant = DenseMatrix(1, len(coefficients), coefficients.tolist()), Vectors.dense([intercept])
    ends = spark.createDataFrame([(Vectors.dense([x] * len(coefficients)), x) for x in (0.0, 1.0)], ["features", label])
    return LogisticRegression(labelCol=label, maxIter=0, lowerBoundsOnCoefficients=wanted, upperBoundsOnCoefficients=wanted,
                              lowerBoundsOnIntercepts=constant, upperBoundsOnIntercepts=constant).fit(ends)


class LogisticRows:
    """Rows kept for unpenalised logistic regressions of ``label`` (0 or 1), each over all rows or over some groups.

    ``group`` is a whole number per row; rows without one are left out.  Use it in a ``with`` statement, which releases
    the rows at its end.
    """

    def __init__(self, rows: DataFrame, categories: list[str], numbers: list[str], label: str, group: Column):
        self.categories, self.numbers, self.label = categories, numbers, label
        self.rows = persisted(rows.withColumn("group", group.cast("int")).where("group is not null"))
        self.encoder = fit_encoder(self.rows, categories, numbers)
        self.sizes = [len(values) + 1 for values in self.encoder.stages[0].labelsArray]
        self.blocks = None
        if sum(self.sizes) + len(numbers) <= GRAM_SLOTS:
            indexed = self.encoder.stages[0].transform(self.rows)
            columns = [F.col("group"), F.col(label).cast("double"), *(F.col(f"{c}_index").cast("int") for c in categories), *(F.col(c).cast("double") for c in numbers)]
            n = len(categories)
            self.blocks = persisted(indexed.select(*columns).mapInArrow(lambda batches: pack(batches, n), "group int, label binary, indexes binary, numbers binary"), spread=False)
            # Packed here, as fits that run side by side would wait for each other's blocks.
            self.blocks.count()

    def __enter__(self) -> LogisticRows:
        return self

    def __exit__(self, *_) -> None:
        self.rows.unpersist()
        if self.blocks:
            self.blocks.unpersist()

    def fit(self, groups: Column | None = None, without: str | None = None) -> PipelineModel:
        """The dictionaries and a model of the rows whose ``group`` meets a condition; ``without`` names a column to leave
        out.  Categories that these rows lack count for nothing."""
        groups = F.lit(True) if groups is None else groups
        if self.blocks is None:
            return self._fit_wide(groups, without)
        sizes, width = self.sizes, 1 + len(self.numbers) + sum(self.sizes)
        chosen = self.blocks.where(groups).select("label", "indexes", "numbers")

        def sums(weights: np.ndarray, curved: bool) -> tuple[np.ndarray, np.ndarray]:
            found = chosen.mapInArrow(lambda batches: add_up(batches, weights, sizes, curved), "sums binary").rdd
            slope, upper = np.split(found.map(lambda row: np.frombuffer(row[0])).treeReduce(np.add), [width + 1])
            bend = np.zeros((width, width) if curved else (0, 0))
            bend[np.triu_indices(len(bend))] = upper
            return slope, bend + np.triu(bend, 1).T

        # The last slot of a category is that of null and unseen values.
        free = [np.array([c != without]) for c in self.numbers] + [np.arange(size) < (size - 1) * (c != without) for c, size in zip(self.categories, sizes)]
        weights = newton(sums, np.concatenate([[False], *free]))
        blocks = np.split(weights[1 + len(self.numbers):], np.cumsum(sizes)[:-1])
        coefficients = np.concatenate([*(b[:-1] for b in blocks), weights[1:1 + len(self.numbers)]])
        return PipelineModel(stages=[*self.encoder.stages, logistic_model(self.rows.sparkSession, self.label, coefficients, float(weights[0]))])

    def _fit_wide(self, groups: Column, without: str | None) -> PipelineModel:
        """By gradients alone, for more slots than a curvature matrix can have."""
        rows = self.rows.where(groups)
        encoder = fit_encoder(rows, [c for c in self.categories if c != without], [c for c in self.numbers if c != without])
        data = persisted(encoder.transform(rows).select("features", self.label))
        try:
            return PipelineModel(stages=[*encoder.stages, LogisticRegression(labelCol=self.label).fit(data)])
        finally:
            data.unpersist()
