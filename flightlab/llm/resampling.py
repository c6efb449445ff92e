"""Resampling of documents towards a target distribution.

Documents are weighed by how much likelier their words and word pairs are in the target than in the corpus.  Adding
Gumbel noise to the weights and taking the highest sums draws documents without replacement in proportion to their
importance.  The ranks come from a distributed radix sort.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import chain, repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlab.llm.words import chunks
from flightlab.session import stored

BUCKETS = 10_000
#: Bits sorted by in one pass, and the most rows that a task places at a time.
DIGIT, BLOCK = 12, 1 << 20

_WORD, _GAP = re.compile(rb"[0-9a-z\x80-\xff]+"), re.compile(rb"[^0-9a-z\x80-\xff]")
_PIECE = 1 << 20


def text_features(text: bytes) -> Iterator[tuple[int, np.ndarray]]:
    """Word count and feature buckets of a text, piece by piece.

    Words are runs of digits, letters and non-ASCII characters, A-Z folded.  Each word and each pair of neighbours,
    joined by a space, is a feature; its bucket is its CRC-32 modulo ``BUCKETS``.
    """
    text, at, last = text.lower(), 0, None
    while at < len(text):
        gap = _GAP.search(text, at + _PIECE)
        end = gap.start() if gap else len(text)
        words = _WORD.findall(text, at, end)
        at = end
        if words:
            ones = list(map(crc32, words))
            followed = list(map(crc32, repeat(b" "), ones))
            pairs = map(crc32, words, chain([last], followed)) if last is not None else map(crc32, words[1:], followed)
            yield len(words), np.fromiter(chain(ones, pairs), np.int64) % BUCKETS
            last = followed[-1]


def feature_counts(docs: DataFrame, text: str = "text") -> np.ndarray:
    """How often the features of each bucket occur in all texts.  Each task sends one row per bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(BUCKETS, np.int64)
        for _, texts in chunks(batches, "text"):
            for value in texts:
                for _, buckets in text_features(value):
                    totals += np.bincount(buckets, minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(totals)], names=["bucket", "n"])

    rows = docs.select(F.col(text).alias("text")).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(BUCKETS, np.int64)
    for row in rows.collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log-likelihood ratio of each bucket, target over corpus, in thousandths and rounded down; one is added to each count."""
    above, below = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1.0) * above / ((s + 1.0) * below))) for s, t in zip(corpus.tolist(), target.tolist())])


def weigh_documents(docs: DataFrame, target: DataFrame, id: str = "doc_id", text: str = "text", seed: int = 7) -> DataFrame:
    """One row per document: the id, ``n_words``, ``n_features``, ``weight`` (the mean gain of its features, 0 without
    any) and ``score`` (the weight plus noise that the id and the seed decide).  ``target`` holds texts in a column of
    the same name.  A null text has no words, and a null id counts as an empty one."""
    gains = docs.sparkSession.sparkContext.broadcast(bucket_gains(feature_counts(docs, text), feature_counts(target, text)))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in chunks(batches, "text"):
            sums = np.zeros((3, len(texts)), np.int64)
            for i, value in enumerate(texts):
                for words, buckets in text_features(value):
                    sums[:, i] += words, len(buckets), gains.value[buckets].sum()
            words, features, gain = sums
            yield pa.RecordBatch.from_arrays([part.column("id"), *map(pa.array, (words, features, gain // np.maximum(features, 1)))],
                                             names=["id", "n_words", "n_features", "weight"])

    kind = docs.schema[id].dataType.simpleString()
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text")).mapInArrow(
        weigh, f"id {kind}, n_words long, n_features long, weight long")
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((drawn.cast("double") + 0.5) / 4294967296.0)))
    return rows.withColumn("score", F.col("weight") + noise).withColumnRenamed("id", id)


def rank_documents(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, id: str = "doc_id",
                   text: str = "text", seed: int = 7) -> DataFrame:
    """The rows of ``weigh_documents`` with ``rank``: 1, 2, 3 and so on for the ``percent`` of all documents of at least
    ``least_words`` words that have the highest scores, ties to the smaller id (null last); null for the others.

    Ids are whole numbers.  Rows that repeat an id and a text are documents of their own, ranked next to each other.
    """
    rows = stored(weigh_documents(docs, target, id, text, seed), "weights")
    able = rows.where(F.col("n_words") >= least_words)
    x = able.agg(F.count("*").alias("n"), F.min("score").alias("low"), F.max("score").alias("high"), F.min(id).alias("first"),
                 F.max(id).alias("last")).first()
    sign = -2**63 if (x["first"] or 0) < 0 else 0
    keyed = able.withColumns({"_high": (F.lit(x["high"]) - F.col("score")) * 2 + F.col(id).isNull().cast("long"),
                              "_low": F.coalesce(F.col(id).cast("long").bitwiseXOR(F.lit(sign)), F.lit(0).cast("long"))})
    spread = 2 * ((x["high"] or 0) - (x["low"] or 0)) + 1
    placed = radix_places(keyed, [("_high", spread.bit_length()), ("_low", 64 if sign else (x["last"] or 0).bit_length())])
    rank = F.when(F.col("place") < x["n"] * percent // 100, F.col("place") + 1)
    others = rows.where(F.col("n_words") < least_words).withColumn("rank", F.lit(None).cast("long"))
    return placed.select(*rows.columns, rank.alias("rank")).unionByName(others)


def resample_documents(docs: DataFrame, target: DataFrame, **options) -> DataFrame:
    """The documents drawn by ``rank_documents``, with all their columns; rows that share an id are drawn together."""
    id = options.get("id", "doc_id")
    drawn = rank_documents(docs, target, **options).where("rank is not null").select(F.col(id).alias("_drawn")).distinct()
    return docs.join(drawn, F.col(id).eqNullSafe(F.col("_drawn")), "left_semi")


def radix_places(rows: DataFrame, key: list[tuple[str, int]]) -> DataFrame:
    """Adds ``place``, from 0, of each row in ascending order of ``key``: columns that are not negative, most significant
    first, each with its number of bits.

    Sorts by the least significant digit first.  Each pass counts the digits of every block of rows; running sums of these
    counts tell each block where its rows of a digit go, and the rows of a block keep their order.  Blocks are bounded
    whatever the keys are, and each pass is written to the shared folder.
    """
    columns = [c for c in rows.columns if c != "place"]
    held = stored(rows.select(*columns).withColumn("place", F.monotonically_increasing_id()), "places")
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block = min(BLOCK, held.count() // tasks + 1)
    for shift in range(0, max(1, sum(bits for _, bits in key)), DIGIT):
        now = held.withColumns({"block": F.expr(f"place div {block}"), "digit": _digit(key, shift)})
        counts = now.groupBy("digit", "block").agg(F.count("*").alias("n"))
        digits = counts.groupBy("digit").agg(F.sum("n").alias("n"))
        before = lambda window: F.coalesce(F.sum("n").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        # One row per digit value, 4,096 at most.
        digits = digits.select("digit", before(Window.orderBy("digit")).alias("base"))
        starts = (counts.withColumn("first", before(Window.partitionBy("digit").orderBy("block"))).join(digits, "digit")
                  .select(F.col("block").alias("from"), F.col("digit").alias("value"), (F.col("first") + F.col("base")).alias("first")))
        held = stored(now.groupBy("block").cogroup(starts.groupBy("from")).applyInArrow(_place, held.schema), "places")
    return held


def _digit(key: list[tuple[str, int]], shift: int):
    """Bits ``shift`` to ``shift + DIGIT`` of the whole key, read as one long number."""
    value, at = F.lit(0).cast("long"), 0
    for column, bits in reversed(key):
        x = F.col(column)
        if at <= shift < at + bits:
            value = value.bitwiseOR(F.shiftrightunsigned(x, shift - at))
        elif shift < at < shift + DIGIT and bits:
            value = value.bitwiseOR(F.shiftleft(x, at - shift))
        at += bits
    return value.bitwiseAND(F.lit((1 << DIGIT) - 1))


def _place(rows: pa.Table, starts: pa.Table) -> pa.Table:
    """A counting sort of one block: its rows of each digit go, in their order, to the places from ``first`` on."""
    first = np.zeros(1 << DIGIT, np.int64)
    first[np.asarray(starts["value"])] = np.asarray(starts["first"])
    rows = rows.take(pa.array(np.argsort(np.asarray(rows["place"]))))
    digit = np.asarray(rows["digit"])
    order = np.argsort(digit, kind="stable")
    counts = np.bincount(digit, minlength=1 << DIGIT)
    place = np.empty(len(digit), np.int64)
    place[order] = np.arange(len(digit)) - np.repeat(np.cumsum(counts) - counts, counts) + first[digit[order]]
    return rows.drop_columns(["block", "digit"]).set_column(rows.column_names.index("place"), "place", pa.array(place))
