"""Removal of byte passages that an earlier document already holds, by sorting suffixes.

Sorting every suffix of a corpus would move each byte many times over, so the corpus is first cut where only its
content decides: each window of bytes belongs to the piece around its least 16-byte gram.  Equal windows then lie
in pieces with the same gram.  Pieces that are equal as a whole are settled by their hashes; where pieces with one
gram differ, the suffixes that start in them are sorted, and neighbours in that order that agree over a whole window
are repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlab.llm.words import chunks

GRAM = 16
#: Text bytes hashed at a time, records combined before they travel, and text bytes per bucket of records, about.
PIECE, COMBINED, BUCKET_BYTES = 1 << 20, 1_500_000, 24 << 20
#: Pieces with one gram among those combined, beyond which they travel window by window.
FEW = 1024
#: Segments whose suffixes are sorted at a time, about.
SORTED = 16_384

#: Fewest buckets of records.
BUCKETS = 64

#: A piece: hashes of its gram, of all of it and of what stands left and right of the gram (0 if that is less than half of
#: what a window holds besides the gram), the number of its document, where it starts, its length and where its gram lies in it.
PIECE_TYPE = np.dtype([("gram", "u8"), ("whole", "u8"), ("left", "u1"), ("right", "u1"), ("doc", "i4"), ("start", "i4"),
                       ("length", "u1"), ("at", "u1"), ("state", "u1")])
OPEN, COVERED, FREQUENT, MIXED = range(4)

_random = np.random.default_rng(20250301)
_VALUE = _random.integers(1, 2**63, 256, dtype=np.uint64)
_BASE = int(_random.integers(2**61, 2**62)) * 2 + 1


class Hashes:
    """Polynomial hashes of all prefixes of some bytes; any stretch of them is hashed with one subtraction."""

    _powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

    def __init__(self, data: np.ndarray) -> None:
        if len(self._powers[0]) <= len(data):
            for i, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
                powers = np.full(max(2 * PIECE, 2 * len(data)), base, np.uint64)
                powers[0] = 1
                self._powers[i] = np.cumprod(powers)
        self.data = data
        self.prefix = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_VALUE[data] * self._powers[0][:len(data)], out=self.prefix[1:])

    def of(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return (self.prefix[start + length] - self.prefix[start]) * self._powers[1][start]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (x ^ (x >> np.uint64(29))) >> np.uint64(16)


def sort_suffixes(hashes: Hashes, starts: np.ndarray, group: np.ndarray, width: int) -> np.ndarray:
    """The order of ``starts`` by the ``width`` bytes from each, within each group (groups lie together)."""
    return _sorted_suffixes(hashes.data, starts, group, width)[0]


def _sorted_suffixes(data: np.ndarray, starts: np.ndarray, group: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The order of ``starts`` by the ``width`` bytes from each, within each group (groups lie together), and which
    of them in that order agree with the one before in all these bytes.

    The bytes are compared eight at a time, as numbers.  Each pass goes on with those suffixes only that still agree
    with another one of their group, so most leave after the first.
    """
    words = np.ndarray(max(0, len(data) - 7), ">u8", np.ascontiguousarray(data), strides=(1,))
    order, same = np.arange(len(starts)), np.zeros(len(starts), bool)
    live, tied = order.copy(), group
    for at in [*range(0, width - 8, 8), width - 8]:
        x = order[live]
        word = words[starts[x] + at].astype(np.uint64)
        by = np.lexsort((word, tied))
        order[live], word = x[by], word[by]
        new = np.r_[True, (tied[1:] != tied[:-1]) | (word[1:] != word[:-1])][:len(live)]
        more = ~(new & np.r_[new[1:], True][:len(live)])
        live, tied, new = live[more], np.cumsum(new)[more], new[more]
    same[live] = ~new
    return order, same


def remove_earlier_passages(docs: DataFrame, window: int = 50, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: the id, ``n_bytes``, ``n_removed``, ``n_spans`` (runs removed) and ``kept``, the
    bytes that are left.

    Every byte of a text (as UTF-8) goes that is covered by a string of ``window`` bytes which also starts in a
    document with a smaller id.  A null text is empty.  Ids are whole numbers; a null id follows all others, and rows
    that share an id remove nothing from each other.

    Equal pieces met by one task travel once, and windows around grams that very many pieces share are grouped by
    their bytes, so no passage gathers all its documents in one task.
    """
    if not GRAM + 8 <= window <= 128:
        raise ValueError(f"the window needs {GRAM + 8} to 128 bytes")
    spark = docs.sparkSession
    value = F.coalesce(text, F.lit(""))
    rows = docs.select(F.coalesce(F.col(id).cast("long"), F.lit(2**63 - 1)).alias("id"), F.hash(value).alias("tag"),
                       value.alias("text"))
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    buckets = max(BUCKETS, int(spark.conf.get("spark.sql.shuffle.partitions")), size // BUCKET_BYTES)
    pieces = rows.mapInArrow(lambda batches: _cut(batches, window, buckets), "bucket int, pieces binary, ids binary, tags binary")
    marks = (pieces.groupBy("bucket").applyInArrow(_settle, "id long, tag int, marks binary")
             .groupBy("id", "tag").agg(F.collect_list("marks").alias("marks")))
    marked = rows.join(marks, ["id", "tag"], "left")

    segments = marked.where("marks is not null").mapInArrow(
        lambda batches: _segments(batches, window), "gram long, id long, tag int, start int, at int, segment binary")
    found = segments.repartition("gram").sortWithinPartitions("gram").mapInArrow(
        lambda batches: _repeats(batches, window), "id long, tag int, start int")
    found = found.groupBy("id", "tag").agg(F.collect_set("start").alias("starts"))
    kept = marked.join(found, ["id", "tag"], "left").mapInArrow(
        lambda batches: _keep(batches, window), "id long, n_bytes long, n_removed long, n_spans long, kept binary")
    own = F.when(F.col("id") < 2**63 - 1, F.col("id")).cast(docs.schema[id].dataType)
    return kept.select(own.alias(id), "n_bytes", "n_removed", "n_spans", "kept")


def _cut(batches: Iterator[pa.RecordBatch], window: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """The pieces of all texts, packed by bucket."""
    waiting, ids, tags, count = [], [], [], 0
    for part, texts in chunks(batches, "text", PIECE):
        for at in range(0, max(map(len, texts), default=0) or 1, PIECE - 256) if len(texts) == 1 else [0]:
            found, owner = pieces_of([t[at:at + PIECE - 256 + window - 1] for t in texts] if len(texts) == 1 else texts, window)
            found["doc"] = owner + sum(map(len, ids))
            found["start"] += at
            waiting.append(found)
            count += len(found)
        ids.append(np.asarray(part.column("id")))
        tags.append(np.asarray(part.column("tag")))
        if count >= COMBINED:
            yield _packed(np.concatenate(waiting), np.concatenate(ids), np.concatenate(tags), buckets)
            waiting, ids, tags, count = [], [], [], 0
    if count:
        yield _packed(np.concatenate(waiting), np.concatenate(ids), np.concatenate(tags), buckets)


def pieces_of(texts: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray]:
    """The pieces of some texts and the text of each."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum([len(t) for t in texts])
    if len(data) < window:
        return np.empty(0, PIECE_TYPE), np.empty(0, np.int64)
    hashes = Hashes(data)
    grams = _mixed(hashes.of(np.arange(len(data) - GRAM + 1), GRAM))
    width, span = window - GRAM + 1, 1
    least = grams << np.uint64(21) | np.arange(len(grams), dtype=np.uint64)
    while span * 2 <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    n = len(data) - window + 1
    least = (np.minimum(least[:n], least[width - span:width - span + n]) & np.uint64((1 << 21) - 1)).astype(np.int64)
    inside = np.ones(n, bool)
    for end in ends[:-1]:
        inside[max(0, end - window + 1):end] = False
    start = np.flatnonzero(inside)
    if not len(start):
        return np.empty(0, PIECE_TYPE), np.empty(0, np.int64)
    gram = least[start]
    new = np.flatnonzero(np.r_[True, (gram[1:] != gram[:-1]) | (start[1:] != start[:-1] + 1)])
    length = start[np.r_[new[1:] - 1, len(start) - 1]] + window - start[new]
    start, gram = start[new], gram[new]
    owner = np.searchsorted(ends, start, side="right")
    out = np.zeros(len(start), PIECE_TYPE)
    out["gram"], out["start"], out["length"], out["at"] = grams[gram], start - np.r_[0, ends][owner], length, gram - start
    side = (window - GRAM) // 2
    before, after = np.minimum(gram - start, side), np.minimum(start + length - gram - GRAM, side)
    for name, at, held in (("left", gram - before, before), ("right", gram + GRAM, after)):
        out[name] = np.where(held == side, _mixed(hashes.of(at, held)) % np.uint64(255) + np.uint64(1), 0)
    out["whole"] = _mixed(hashes.of(start, length) + (length * 256 + gram - start).astype(np.uint64) * np.uint64(_BASE))
    return out, owner


def _ordered(pieces: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The pieces by gram, content and document, the id of each, and which of them start a new gram and a new content."""
    own = ids[pieces["doc"]]
    order = np.lexsort((own, pieces["whole"], pieces["gram"]))
    pieces = pieces[order]
    gram = np.r_[True, pieces["gram"][1:] != pieces["gram"][:-1]]
    return pieces, own[order], gram, gram | np.r_[True, pieces["whole"][1:] != pieces["whole"][:-1]]


def _packed(pieces: np.ndarray, ids: np.ndarray, tags: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Pieces by bucket of their gram.  Those whose state is known already go to any bucket: pieces that a smaller
    document of the same task holds too, and all but one of those with a frequent gram.  Bytes of equal rank lie
    together, and a bucket names each document once, as that compresses well."""
    pieces, own, gram, whole = _ordered(pieces, ids)
    covered = own > own[whole][np.cumsum(whole) - 1]
    turn = np.cumsum(gram) - 1
    frequent = (np.bincount(turn, weights=~covered) > FEW)[turn]
    pieces["state"] = np.where(covered, COVERED, np.where(frequent, FREQUENT, OPEN))
    away = covered | frequent & ~gram
    scatter = _mixed(own.view(np.uint64) * np.uint64(_BASE) + pieces["start"].astype(np.uint64))
    bucket = (np.where(away, scatter, pieces["gram"]) % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    used, first = np.unique(bucket[order], return_index=True)
    rows = []
    for x in np.split(pieces[order], first[1:]):
        docs, x["doc"] = np.unique(x["doc"], return_inverse=True)
        rows.append([pa.compress(np.ascontiguousarray(v.view(np.uint8).reshape(len(v), -1).T), "zstd", asbytes=True)
                     for v in (x, ids[docs], tags[docs])])
    return pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(c, pa.binary()) for c in zip(*rows))],
                                      names=["bucket", "pieces", "ids", "tags"])


def _settle(table: pa.Table) -> pa.Table:
    """What is known of each piece of a bucket once all pieces with its gram are there; pieces that no other document
    can share leave.

    Two pieces share a window only if they agree in half of what a window holds besides the gram, to its left or to its
    right.
    """
    def unpacked(column: str, kind: np.dtype) -> list[np.ndarray]:
        plain = (_decompressed(v) for v in table[column].to_pylist())
        return [x.reshape(kind.itemsize, -1).T.copy().view(kind)[:, 0] for x in plain]

    pieces, ids, tags = unpacked("pieces", PIECE_TYPE), unpacked("ids", np.dtype("i8")), unpacked("tags", np.dtype("i4"))
    for x, before in zip(pieces, np.cumsum([0, *map(len, ids)])):
        x["doc"] += before
    pieces, own, gram, whole = _ordered(np.concatenate(pieces), np.concatenate(ids))
    covered = (pieces["state"] == COVERED) | (own > own[whole][np.cumsum(whole) - 1])
    turn = np.cumsum(gram) - 1
    frequent = np.maximum.reduceat(pieces["state"] == FREQUENT, np.flatnonzero(gram))[turn]
    shared = np.zeros(len(pieces), bool)
    for side in ("left", "right"):
        held = np.flatnonzero(pieces[side])
        if not len(held):
            continue
        key = turn[held] * 256 + pieces[side][held]
        order = np.argsort(key, kind="stable")
        by, key = held[order], key[order]
        new = np.r_[True, key[1:] != key[:-1]]
        differ = [np.minimum.reduceat(x[by], np.flatnonzero(new)) < np.maximum.reduceat(x[by], np.flatnonzero(new)) for x in (own, pieces["whole"])]
        shared[by] |= (differ[0] & differ[1])[np.cumsum(new) - 1]
    pieces["state"] = np.where(covered, COVERED, np.where(frequent, FREQUENT, np.where(shared, MIXED, OPEN)))
    some = pieces["state"] != OPEN
    pieces, own, tag = pieces[some], own[some], np.concatenate(tags)[pieces["doc"][some]]
    order = np.lexsort((tag, own))
    pieces, own, tag = pieces[order], own[order], tag[order]
    new = np.flatnonzero(np.r_[True, (own[1:] != own[:-1]) | (tag[1:] != tag[:-1])][:len(own)])
    marks = [x.tobytes() for x in np.split(pieces[list(MARK_TYPE.names)].astype(MARK_TYPE), new[1:])] if len(new) else []
    return pa.table({"id": pa.array(own[new]), "tag": pa.array(tag[new]), "marks": pa.array(marks, pa.binary())})


def _decompressed(value: bytes) -> np.ndarray:
    return np.frombuffer(pa.CompressedInputStream(pa.BufferReader(value), "zstd").read(), np.uint8)


MARK_TYPE = np.dtype([(name, PIECE_TYPE[name]) for name in ("gram", "start", "length", "at", "state")])


def _marks(column: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(b"".join(x or []), MARK_TYPE) for x in column.to_pylist()]


def _segments(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """The bytes of all pieces that are not settled, by gram.  Pieces of frequent grams are cut into windows, by their
    hash; of equal windows one travels, and the others are known to repeat (they have no bytes)."""
    waiting, count = [], 0
    for part, texts in chunks(batches, "text", PIECE):
        found = [m[m["state"] != COVERED] for m in _marks(part.column("marks"))]
        owner = pa.array(np.repeat(np.arange(len(found)), [len(m) for m in found]))
        marks = np.concatenate(found)
        cut = [text[s:s + n] for text, m in zip(texts, found) for s, n in zip(m["start"].tolist(), m["length"].tolist())]
        rows = pa.RecordBatch.from_arrays(
            [pa.array(marks["gram"].astype(np.int64)), part.column("id").take(owner), part.column("tag").take(owner),
             pa.array(marks["start"]), pa.array(marks["at"].astype(np.int32)), pa.array(cut, pa.binary())],
            names=["gram", "id", "tag", "start", "at", "segment"])
        frequent = marks["state"] == FREQUENT
        yield rows.filter(pa.array(~frequent))
        waiting.append(rows.filter(pa.array(frequent)))
        count += len(waiting[-1])
        if count >= SORTED:
            yield _single(pa.Table.from_batches(waiting), window)
            waiting, count = [], 0
    if count:
        yield _single(pa.Table.from_batches(waiting), window)


def _single(table: pa.Table, window: int) -> pa.RecordBatch:
    """The windows of segments as rows of their own."""
    table = table.sort_by("gram").combine_chunks()
    owner, place, hit, keys = _sorted_windows(table, window)
    segments = table["segment"].to_pylist()
    cut = [None if h else segments[o][p:p + window] for o, p, h in zip(owner.tolist(), place.tolist(), hit.tolist())]
    start = np.asarray(table["start"])[owner] + place.astype(np.int32)
    keys = np.where(hit, keys + start.astype(np.uint64), keys).view(np.int64)
    return pa.RecordBatch.from_arrays(
        [pa.array(keys), *(table[c].take(pa.array(owner)).combine_chunks() for c in ("id", "tag")), pa.array(start),
         pa.array(np.zeros(len(start), np.int32)), pa.array(cut, pa.binary())], names=["gram", "id", "tag", "start", "at", "segment"])


def _repeats(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Where windows start that a smaller document holds too, from segments sorted by gram."""
    waiting, count = [], 0

    def settle(table: pa.Table) -> pa.RecordBatch:
        owner, place, hit, _ = _sorted_windows(table, window)
        owner, place = pa.array(owner[hit]), place[hit].astype(np.int32)
        return pa.RecordBatch.from_arrays(
            [*(table[c].take(owner).combine_chunks() for c in ("id", "tag")), pa.array(np.asarray(table["start"].take(owner)) + place)],
            names=["id", "tag", "start"])

    for batch in batches:
        known = batch.column("segment").is_null()
        yield batch.filter(known).select(["id", "tag", "start"])
        waiting.append(batch.filter(pa.compute.invert(known)))
        count += len(waiting[-1])
        if count >= SORTED:
            table = pa.Table.from_batches(waiting)
            grams = np.asarray(table["gram"])
            end = int(np.searchsorted(grams, grams[-1]))
            if end:
                yield settle(table.slice(0, end))
            waiting, count = table.slice(end).to_batches(), len(table) - end
    if count:
        yield settle(pa.Table.from_batches(waiting))


def _sorted_windows(table: pa.Table, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All windows of segments that are sorted by gram: the segment and the place of each, whether a smaller document
    has an equal one here, and its hash.

    Equal windows have the same gram in the same place, so only suffixes that agree in both are sorted.
    """
    grams, ids, at = (np.asarray(table[c]) for c in ("gram", "id", "at"))
    segments = table["segment"].to_pylist()
    lengths = np.array([len(s) for s in segments])
    hashes = Hashes(np.frombuffer(b"".join(segments), np.uint8))
    counts = lengths - window + 1
    owner = np.repeat(np.arange(len(segments)), counts)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    by = np.lexsort((at[owner] - place, grams[owner]))
    owner, place = owner[by], place[by]
    starts, away, grams = (np.cumsum(lengths) - lengths)[owner] + place, at[owner] - place, grams[owner]
    group = np.cumsum(np.r_[True, (grams[1:] != grams[:-1]) | (away[1:] != away[:-1])])
    order, same = _sorted_suffixes(hashes.data, starts, group, window)
    owner, place, starts = owner[order], place[order], starts[order]
    new = ~same
    least = np.minimum.reduceat(ids[owner], np.flatnonzero(new))[np.cumsum(new) - 1]
    return owner, place, ids[owner] > least, hashes.of(starts, window)


def _keep(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for part, texts in chunks(batches, "text", PIECE):
        removed, spans, kept = [], [], []
        for text, marks, starts in zip(texts, _marks(part.column("marks")), part.column("starts")):
            marks = marks[marks["state"] == COVERED]
            if not len(marks) and not starts.is_valid:
                left, runs = text, 0
            else:
                single = np.asarray(starts.values) if starts.is_valid else np.empty(0, np.int32)
                edges = np.zeros(len(text) + 1, np.int32)
                np.add.at(edges, np.r_[marks["start"], single], 1)
                np.add.at(edges, np.r_[marks["start"] + marks["length"], single + window], -1)
                gone = np.cumsum(edges[:-1]) > 0
                left = np.frombuffer(text, np.uint8)[~gone].tobytes()
                runs = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) > 0))
            removed.append(len(text) - len(left))
            spans.append(runs)
            kept.append(left)
        yield pa.RecordBatch.from_arrays(
            [part.column("id"), pa.array([len(t) for t in texts], pa.int64()), pa.array(removed, pa.int64()),
             pa.array(spans, pa.int64()), pa.array(kept, pa.binary())], names=["id", "n_bytes", "n_removed", "n_spans", "kept"])
