"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: n-gram lengths, hash buckets, and code points of a text scored at a time.
LENGTHS = (1, 2, 3)
BUCKETS = 1 << 16
PIECE = 1 << 17
#: Most languages a model may learn; it bounds the broadcast matrix.
MOST_LANGUAGES = 1000
UNDETERMINED = "und"


@dataclass
class LanguageModel:
    """The languages' names, and for each of them (row) the log-probability of each bucket."""

    languages: list[str]
    log_probability: np.ndarray


def _letter_codes() -> np.ndarray:
    """For each code point its lower-case letter, or 0 if it is no letter."""
    codes = np.zeros(0x110000, np.uint32)
    for i in range(0x110000):
        c = chr(i)
        if c.isalpha():
            low = c.lower()
            codes[i] = ord(low) if len(low) == 1 else i
    return codes


_codes: list[np.ndarray] = []


def text_grams(text: str) -> Iterator[np.ndarray]:
    """Bucket of each n-gram of a text, piece by piece.  Letters are lower-cased and each run of anything
    else, as well as both ends, counts as one gap; the last letters of a piece start the next one, so each
    n-gram appears once."""
    if not _codes:
        _codes.append(_letter_codes())
    tail = np.zeros(1, np.uint32)
    for at in range(0, len(text), PIECE):
        codes = _codes[0][np.frombuffer(text[at:at + PIECE].encode("utf-32-le", "surrogatepass"), np.uint32)]
        if at + PIECE >= len(text):
            codes = np.append(codes, np.uint32(0))
        kept = len(tail)
        codes = np.concatenate((tail, codes))
        old = np.arange(len(codes)) < kept
        letter = codes > 0
        keep = old | letter | np.concatenate(([True], letter[:-1]))
        codes, kept = codes[keep], int(old[keep].sum())
        out, grams = [], np.full(len(codes), 17, np.uint32)
        for n in range(1, max(LENGTHS) + 1):
            grams = (grams[:len(codes) - n + 1] if n > 1 else grams) * np.uint32(0x01000193) ^ codes[n - 1:]
            grams = grams * np.uint32(0x9E3779B1)
            if n in LENGTHS:
                fresh = grams[max(0, kept - n + 1):]
                if n == 1:
                    fresh = fresh[codes[kept:] > 0]
                out.append((fresh ^ (fresh >> np.uint32(15))) >> np.uint32(16))
        yield np.concatenate(out)
        tail = codes[-(max(LENGTHS) - 1):]


def fit_languages(rows: DataFrame, text: str = "text", language: str = "lang", smoothing: float = 0.5) -> LanguageModel:
    """Count the n-grams of all rows whose text and language are not null.  Each task sends one row per
    language with its counts per bucket, so what moves does not depend on the texts' length."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        waiting: dict[str, list[np.ndarray]] = {}
        held: dict[str, int] = {}

        def settle(name: str) -> None:
            sums[name] = sums.get(name, 0) + np.bincount(np.concatenate(waiting.pop(name)), minlength=BUCKETS)
            held[name] = 0

        for batch in batches:
            for name, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                for grams in text_grams(value.as_py()):
                    waiting.setdefault(name, []).append(grams)
                    held[name] = held.get(name, 0) + len(grams)
                    if held[name] >= BUCKETS * 4:
                        settle(name)
        for name in list(waiting):
            settle(name)
        for name, totals in sums.items():
            some = np.flatnonzero(totals)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(some), pa.string()), pa.array(some.astype(np.int32)), pa.array(totals[some])],
                names=["language", "bucket", "n"])

    counted = (rows.select(F.col(language), F.col(text)).dropna()
               .mapInArrow(count, "language string, bucket int, n long").groupBy("language", "bucket").agg(F.sum("n").alias("n")))
    counts = counted.limit(BUCKETS * MOST_LANGUAGES + 1).toArrow()
    if len(counts) > BUCKETS * MOST_LANGUAGES:
        raise ValueError(f"more than {MOST_LANGUAGES} languages")
    names = sorted(set(counts["language"].to_pylist()))
    place = {name: i for i, name in enumerate(names)}
    table = np.full((BUCKETS, len(names)), smoothing)
    table[np.asarray(counts["bucket"]), [place[x] for x in counts["language"].to_pylist()]] += np.asarray(counts["n"])
    return LanguageModel(names, np.ascontiguousarray(np.log(table / table.sum(axis=0)).T, np.float32))


def predict_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Adds ``lang_pred`` and ``score`` (the probability of the prediction among the learned languages).

    All n-grams of the whole text count.  A text that is null or has no letter is ``und`` with score 0, as
    is every text if no language was learned.  Ties go to the first language by name.  Columns of these names
    are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]

    @F.arrow_udf("struct<lang_pred:string,score:double>")
    def predict(texts: pa.Array) -> pa.Array:
        found = [_predict(x.as_py() or "", shared.value) for x in texts]
        return pa.StructArray.from_arrays([pa.array([n for n, _ in found], pa.string()), pa.array([s for _, s in found], pa.float64())],
                                          names=["lang_pred", "score"])

    # Otherwise a filter on the prediction would predict once more, in a second Python worker of each task.
    predict = predict.asNondeterministic()
    return docs.select(*kept, predict(F.col(text)).alias("_found")).select(*kept, "_found.*")


def _predict(text: str, model: LanguageModel) -> tuple[str, float]:
    total, grams_seen = np.zeros(len(model.languages)), 0
    for grams in text_grams(text):
        grams = grams.astype(np.intp)
        total += [column.take(grams).sum() for column in model.log_probability]
        grams_seen += len(grams)
    if not grams_seen or not model.languages or not any(c.isalpha() for c in text):
        return UNDETERMINED, 0.0
    best = int(np.argmax(total))
    return model.languages[best], float(1 / np.exp(total - total[best]).sum())
