"""Removal of passages that repeat anywhere in a corpus, found through difference-cover anchors.

A passage is ``WINDOW`` consecutive words.  Hashing every window of a corpus would move a row per word,
so only short anchors at the positions of a difference cover travel first: for any two places that hold
the same window, some shift below the period puts both on cover positions, so they share an anchor
there.  Only windows that hold a repeated anchor can repeat; those are extended to full width and compared
by a 96-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlab.llm.words import chunks, combine, inside_one_text, window_hashes, word_hashes

#: Every difference modulo PERIOD is a difference of two COVER positions.
PERIOD = 21
COVER = (0, 1, 4, 14, 16)

_ON_COVER = np.isin(np.arange(PERIOD), COVER)
#: What travels for each place: the text's key, the packed place (see ``_emit``) and its hash in two parts.
_PLACES = "key long, place long, low long, high int"


def remove_repeated_passages(docs: DataFrame, text: str = "text", window: int = 35) -> DataFrame:
    """One row per distinct text: ``text_key`` and ``text_size`` (see ``text_identity``), ``n_words``,
    ``n_removed`` and ``kept`` (the words left, joined by single spaces).

    Every word covered by a window that also starts anywhere else goes, all copies included; a null text
    is empty, and a text shorter than the window keeps all its words.  Equal texts are compared once.  The
    texts are shuffled once and read three times.  A hot passage sends one row per chunk of texts, as
    repeats within a chunk are settled there.
    """
    if window < PERIOD + 4:
        raise ValueError(f"the window needs {PERIOD + 4} words or more")
    texts = (docs.select(*text_identity(text), F.coalesce(text, F.lit("")).alias("text"))
             .groupBy("key", "size").agg(F.first("text").alias("text"), F.count("*").alias("copies")))
    anchors = texts.mapInArrow(lambda batches: _anchors(batches, window), _PLACES)
    flagged = _repeated(anchors, ["low"])
    marked = texts.join(flagged, ["key", "size"])
    passages = marked.mapInArrow(lambda batches: _passages(batches, window), _PLACES)
    repeated = _repeated(passages, ["low", "high"])
    return (texts.join(repeated, ["key", "size"], "left")
            .mapInArrow(lambda batches: _keep(batches, window),
                        "text_key long, text_size int, n_words long, n_removed long, kept string"))


def text_identity(text: str = "text") -> list:
    """Columns ``key`` and ``size`` that name a text: its 64-bit hash and its length in bytes."""
    value = F.coalesce(text, F.lit(""))
    return [F.xxhash64(value).alias("key"), F.octet_length(value).alias("size")]


def _repeated(places: DataFrame, by: list[str]) -> DataFrame:
    """Per text, the word positions whose hash occurs elsewhere."""
    others = F.count("*").over(Window.partitionBy(*by))
    return (places.withColumn("n", others).where("n > 1 or place & 1 = 1")
            .select("key", F.shiftright("place", 32).cast("int").alias("size"),
                    (F.shiftright("place", 1).bitwiseAND(F.lit((1 << 31) - 1))).cast("int").alias("at"))
            .groupBy("key", "size").agg(F.collect_list("at").alias("places")))


def _emit(part: pa.RecordBatch, owner: np.ndarray, at: np.ndarray, low: np.ndarray, high: np.ndarray,
          known: np.ndarray | bool = False) -> pa.RecordBatch:
    """Rows for the given positions.  A hash that repeats within the chunk is known to repeat; only its
    first row travels under that hash, the others under one of their own.  To keep the rows short, text
    size, position and that knowledge share one number."""
    _, first, group, count = np.unique(low, return_index=True, return_inverse=True, return_counts=True)
    known = (count > 1)[group] | known
    extra = np.ones(len(low), bool)
    extra[first] = False
    keys, sizes = (np.asarray(part.column(c))[owner] for c in ("key", "size"))
    low = np.where(extra, combine(keys.view(np.uint64), at.astype(np.uint64), 77), low)
    place = sizes.astype(np.int64) << 32 | at << 1 | known
    return pa.RecordBatch.from_arrays(
        [pa.array(keys), pa.array(place), pa.array(low.view(np.int64)), pa.array(high.astype(np.uint32).view(np.int32))],
        names=["key", "place", "low", "high"])


def _located(first: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The text of each position in the concatenated words, and the position within that text."""
    owner = np.searchsorted(first, at, side="right") - 1
    return owner, at - first[owner]


def _anchors(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    width = window - PERIOD + 1
    for part, texts in chunks(batches, "text"):
        words, first = word_hashes(texts)
        hashes = window_hashes(words, width)
        at = np.flatnonzero(inside_one_text(first, width))
        owner, place = _located(first, at)
        long = np.diff(first)[owner] >= window
        on = _ON_COVER[place % PERIOD] & long
        low = hashes[at[on]]
        copied = np.asarray(part.column("copies"))[owner[on]] > 1
        yield _emit(part, owner[on], place[on], low, np.zeros(len(low), np.uint64), copied)


def _passages(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for part, texts in chunks(batches, "text"):
        words, first = word_hashes(texts)
        low = window_hashes(words, window, seed=1)
        high = window_hashes(words, window, seed=2)
        places = part.column("places")
        shared = np.zeros(len(words) + 1, np.int64)
        shared[1 + np.repeat(first[:-1], np.diff(np.asarray(places.offsets))) + np.asarray(places.flatten())] = 1
        shared = np.cumsum(shared)
        good = inside_one_text(first, window)
        n = len(good)
        at = np.flatnonzero(good & (shared[PERIOD:PERIOD + n] > shared[:n]))
        owner, place = _located(first, at)
        yield _emit(part, owner, place, low[at], high[at] >> np.uint64(32))


def _keep(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for part, texts in chunks(batches, "text"):
        copies = part.column("copies").to_pylist()
        n_words, n_removed, kept = [], [], []
        for text, copied, places in zip(texts, copies, part.column("places")):
            words = text.split()
            if copied > 1 and len(words) >= window:
                left = []
            elif places.is_valid:
                edges = np.zeros(len(words) + 1, np.int64)
                at = np.asarray(places.values)
                np.add.at(edges, at, 1)
                np.add.at(edges, at + window, -1)
                left = [words[i] for i in np.flatnonzero(np.cumsum(edges)[:-1] == 0)]
            else:
                left = words
            n_words.append(len(words))
            n_removed.append(len(words) - len(left))
            kept.append(b" ".join(left))
        yield pa.RecordBatch.from_arrays(
            [part.column("key"), part.column("size"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
             pa.array(kept, pa.binary()).cast(pa.string())],
            names=["text_key", "text_size", "n_words", "n_removed", "kept"])
