"""Near-duplicate documents by word shingles: SetSketch registers find candidates, full sets confirm them.

Each distinct shingle set is sketched once.  A register holds the smallest of the set's exponential hash
values on a logarithmic scale, so registers of a union are the larger of both and two sets agree in a
register about as often as their similarity.  Equal bands of registers propose links; the similarity is
then estimated by likelihood from all registers, and links that could pass are confirmed on the full
shingle sets.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlab.llm.components import connected_components
from flightlab.llm.passages import text_identity
from flightlab.llm.tiles import compare_tiles
from flightlab.llm.words import chunks, window_hashes, word_hashes
from flightlab.session import new_work_dir

#: Base and rate of the register scale, and its largest value.
BASE, RATE, TOP = 1.001, 20.0, 65535
#: Registers in a band, and the share of links at the threshold that may meet in no band.
BAND, MISSED = 5, 1e-7

_random = np.random.default_rng(987654321)


def near_duplicates(docs: DataFrame, shingle: int = 5, threshold: float = 0.8, id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """One row per document: the id, ``n_shingles``, ``component_id`` and ``kept``.

    Documents link when the Jaccard similarity of their sets of ``shingle``-word sequences (A-Z folded)
    is at least ``threshold``; ``component_id`` is the smallest id that links reach and ``kept`` marks
    the document that bears it.  A text with fewer words counts as one shingle; a text without words, or
    null, links with nothing.  Repeated rows link like other equal texts.  A null id is never kept unless
    its document links with nothing.

    Equal sets are one node from the start.  In each band every node is first compared with one hub only,
    the node that meets most others over all bands.  Bands that still join different components are then
    searched pair by pair in tiles, so a large group of copies costs little and no link that decides a
    component is passed over.  Shingles that no possible partner has bound the similarity of a pair there,
    which rules out heavily edited copies at once.
    """
    return _grouped(docs, shingle, threshold, id, text).select(
        F.col("id").alias(id), F.col("n").alias("n_shingles"), "component_id",
        F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, shingle: int = 5, threshold: float = 0.8, id: str = "doc_id",
                         text: str = "text") -> DataFrame:
    """The documents less the near-duplicates: of each group one row stays, that of the smallest id.

    Options and links are those of ``near_duplicates``.  Rows that repeat both an id and a text are one
    document and leave one row; documents without words all stay, repeated rows included.
    """
    key, size = text_identity(text)
    mine = F.struct(F.col(id).isNull(), F.col(id), key, size)
    extra = _grouped(docs, shingle, threshold, id, text).where("n > 0").groupBy(
        F.struct(F.col("id").isNull(), "id", "key", "size").alias("_row")).agg(
        F.count("*").alias("_copies"), F.first("keeper").alias("_keeper")).where("_copies > 1 or _keeper != _row")
    marked = docs.select(F.struct("*").alias("_doc"), mine.alias("_row")).join(extra, "_row", "left")
    once = marked.where("_keeper = _row").dropDuplicates(["_row"])
    return marked.where("_keeper is null").unionByName(once).select("_doc.*")


def _grouped(docs: DataFrame, shingle: int, threshold: float, id: str, text: str) -> DataFrame:
    """Each row's ``id``, text identity, ``n`` shingles, ``component_id`` and ``keeper``, the row that stands for
    its component."""
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "near-duplicates")
    bands = bands_needed(threshold)
    source = docs.select(F.col(id).alias("id"), *text_identity(text), F.coalesce(text, F.lit("")).alias("text"))
    sketched = source.mapInArrow(
        lambda batches: _sketch(batches, shingle, bands * BAND),
        _ddl(docs, id) + ", key long, size int, n long, node binary, registers binary")
    sketched.write.parquet(f"{folder}/sketches")
    sketches = spark.read.schema(sketched.schema).parquet(f"{folder}/sketches")

    nodes = sketches.where("n > 0").groupBy("node").agg(
        F.first(F.struct("key", "size", "n", "registers")).alias("x")).select("node", "x.*")
    width = BAND * 2
    banded = nodes.select("node", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.lit(bands - 1)),
        lambda i: F.xxhash64(i, F.substring("registers", i * width + 1, F.lit(width))))).alias("turn", "band"))
    banded = banded.join(banded.groupBy("band").agg(F.count("*").alias("members")).where("members > 1"), "band")
    banded.write.parquet(f"{folder}/bands")
    banded = spark.read.schema(banded.schema).parquet(f"{folder}/bands")

    texts = (source.join(nodes.join(banded.select("node").distinct(), "node", "left_semi")
                         .select("node", "key", "size"), ["key", "size"])
             .groupBy("node").agg(F.first("text").alias("text")))
    texts.write.parquet(f"{folder}/texts")
    texts = spark.read.schema(texts.schema).parquet(f"{folder}/texts")

    met = banded.join(banded.groupBy("node").agg(F.sum("members").alias("met")), "node")
    hubs = met.groupBy("band").agg(F.max(F.struct("met", "node"))["node"].alias("hub"))
    stars = banded.join(hubs, "band").where("node != hub").select(F.col("node").alias("a"), F.col("hub").alias("b")).distinct()
    links = _confirmed(_likely(stars, nodes, threshold), texts, shingle, threshold)
    links.write.parquet(f"{folder}/links/0")
    links = spark.read.schema(links.schema).parquet(f"{folder}/links/0")
    reached = connected_components(links)

    labelled = banded.join(reached, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = labelled.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                         F.count("*").alias("rows")).where("low != high")
    rest = labelled.join(mixed.select("band", "rows"), "band").select("turn", "band", "rows", "node", "component")
    rest.write.parquet(f"{folder}/rest")
    rest = spark.read.schema(rest.schema).parquet(f"{folder}/rest")
    lone = _lone_shingles(texts.join(rest.select("node").distinct(), "node", "left_semi"), shingle)
    able = (nodes.select("node", "n", "registers").join(lone, "node", "left")
            .withColumn("shared", F.col("n") - F.coalesce("lone", F.lit(0))).where(F.col("shared") >= F.col("n") * threshold - 1e-6))
    rest = rest.join(able.drop("lone").join(texts, "node"), "node")
    more = compare_tiles(rest, ["band"], "node", lambda x, y: _across(x, y, shingle, threshold), "a binary, b binary")
    more.write.parquet(f"{folder}/links/1")
    joined = reached.select(F.col("node").alias("a"), F.col("component").alias("b"))
    reached = connected_components(joined.unionByName(spark.read.schema(links.schema).parquet(f"{folder}/links/1")))

    row = F.struct(F.col("id").isNull(), "id", "key", "size")
    groups = (sketches.where("n > 0").groupBy("node").agg(F.min(row).alias("least"))
              .join(reached, "node", "left").withColumn("component", F.coalesce("component", "node")))
    least = groups.groupBy("component").agg(F.min("least").alias("keeper"))
    named = groups.join(least, "component").select("node", "keeper")
    return (sketches.select("id", "key", "size", "n", "node").join(named, "node", "left")
            .withColumn("component_id", F.coalesce("keeper.id", "id")))


def _lone_shingles(texts: DataFrame, shingle: int) -> DataFrame:
    """Per node the number of its shingles that no other node has (``lone``), where there are any.  A shingle
    that occurs once names its only owner, so one grouping finds them all."""
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, values in chunks(batches, "text", 1 << 20):
            sets = shingle_sets(values, shingle)
            owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(sets).view(np.int64)), *(part.column(c).take(pa.array(owner)) for c in ("low", "high"))],
                names=["shingle", "low", "high"])

    owners = [F.xxhash64("node").alias("low"), F.xxhash64("node", F.lit(1)).alias("high")]
    once = (texts.select(*owners, "text").mapInArrow(spread, "shingle long, low long, high long").groupBy("shingle")
            .agg(F.count("*").alias("n"), F.min("low").alias("low"), F.min("high").alias("high")).where("n = 1"))
    return texts.select("node", *owners).join(once.groupBy("low", "high").agg(F.count("*").alias("lone")), ["low", "high"]).select("node", "lone")


def _ddl(docs: DataFrame, id: str) -> str:
    return f"id {docs.schema[id].dataType.simpleString()}"


def bands_needed(threshold: float) -> int:
    """Bands of ``BAND`` registers after which at most ``MISSED`` of the links at the threshold stay unseen."""
    return math.ceil(math.log(MISSED) / math.log(1 - threshold ** BAND))


def shingle_sets(texts: list[bytes], shingle: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    words, first = word_hashes(texts, lower=True)
    hashes = window_hashes(words, shingle)
    sets = []
    for start, end in zip(first[:-1], first[1:]):
        if end - start >= shingle:
            sets.append(np.unique(hashes[start:end - shingle + 1]))
        else:
            sets.append(window_hashes(words[start:end], int(end - start), seed=9) if end > start else words[:0])
    return sets


def registers(shingles: np.ndarray, count: int) -> np.ndarray:
    """``count`` SetSketch registers of a set of 64-bit hashes; the registers of a union are the maxima."""
    random = np.random.default_rng(555)
    factors = random.integers(0, 2**31, count, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    shifts = random.integers(0, 2**32, count, dtype=np.uint32)
    least = np.full(count, 2**32 - 1, np.uint32)
    for at in range(0, len(shingles), 2048):
        x = (shingles[at:at + 2048] >> np.uint64(32)).astype(np.uint32)
        y = factors[:, None] * x
        y ^= shifts[:, None]
        y *= np.uint32(0x9E3779B1)
        least = np.minimum(least, y.min(axis=1))
    exponential = -np.log1p(-(least + 0.5) / 2.0**32) / RATE
    return np.clip(np.floor(1 - np.log(exponential) / math.log(BASE)), 0, TOP).astype(np.uint16)


def estimate_similarity(x: np.ndarray, y: np.ndarray, n_x: np.ndarray, n_y: np.ndarray) -> np.ndarray:
    """Likelihood estimate of the Jaccard similarity of sets of known sizes from their registers (one
    row per pair).  Given the sizes, each register is larger in x, larger in y or equal with
    probabilities that depend on the similarity alone; a few Newton steps find the most likely one."""
    more, less = (x > y).sum(axis=1), (x < y).sum(axis=1)
    same = x.shape[1] - more - less
    u, v = n_x / (n_x + n_y), n_y / (n_x + n_y)
    top = np.minimum(u / v, v / u)
    j = np.clip(same / x.shape[1], 1e-6, top * (1 - 1e-9))
    for _ in range(8):
        a, b = np.maximum(u - v * j, 1e-9), np.maximum(v - u * j, 1e-9)
        slope = same / j - more * v / a - less * u / b
        curve = same / j**2 + more * (v / a) ** 2 + less * (u / b) ** 2
        j = np.clip(j + slope / np.maximum(curve, 1e-9), 1e-6, top * (1 - 1e-9))
    return j


def _could_pass(x: np.ndarray, y: np.ndarray, n_x: np.ndarray, n_y: np.ndarray, threshold: float) -> np.ndarray:
    """Pairs whose sizes allow the threshold and whose estimate is less than six deviations below it."""
    slack = 6 * math.sqrt(threshold * (1 - threshold) / x.shape[1])
    fits = np.minimum(n_x, n_y) >= threshold * np.maximum(n_x, n_y) * (1 - 1e-12)
    return fits & (estimate_similarity(x, y, n_x, n_y) >= threshold - slack)


def _registers(column: pa.Array) -> np.ndarray:
    values = column.to_pylist()
    return np.frombuffer(b"".join(values), np.uint16).reshape(len(values), -1)


def _sketch(batches: Iterator[pa.RecordBatch], shingle: int, count: int) -> Iterator[pa.RecordBatch]:
    for part, texts in chunks(batches, "text", 1 << 20):
        sets = shingle_sets(texts, shingle)
        yield pa.RecordBatch.from_arrays(
            [*(part.column(c) for c in ("id", "key", "size")), pa.array([len(s) for s in sets], pa.int64()),
             pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
             pa.array([registers(s, count).tobytes() if len(s) else None for s in sets], pa.binary())],
            names=["id", "key", "size", "n", "node", "registers"])


def _likely(pairs: DataFrame, nodes: DataFrame, threshold: float) -> DataFrame:
    """The pairs that their registers do not rule out."""
    side = lambda c: nodes.select(F.col("node").alias(c), F.col("n").alias(f"n_{c}"), F.col("registers").alias(f"r_{c}"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for x in batches:
            if x.num_rows:
                good = _could_pass(_registers(x.column("r_a")), _registers(x.column("r_b")),
                                   np.asarray(x.column("n_a")), np.asarray(x.column("n_b")), threshold)
                yield x.select(["a", "b"]).filter(pa.array(good))

    return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(keep, "a binary, b binary")


def _across(x: pa.Table, y: pa.Table, shingle: int, threshold: float) -> pa.Table:
    """Links between two tiles of one band whose nodes lie in different components.  A pair is looked at in
    the first band that it shares only, and confirmed on the full sets before it leaves the task.  Only texts
    of pairs that their registers do not rule out are cut into shingles."""
    (c_x, r_x, n_x, s_x), (c_y, r_y, n_y, s_y) = (
        (np.array(t["component"].to_pylist(), object), _registers(t["registers"]), np.asarray(t["n"]), np.asarray(t["shared"]))
        for t in (x, y))
    turn = x["turn"][0].as_py() if len(x) else 0
    likely = []
    for i in range(len(c_x)):
        most = np.minimum(s_x[i], s_y)
        j = np.flatnonzero((c_y != c_x[i]) & (most * (1 + threshold) >= threshold * (n_x[i] + n_y) - 1e-6))
        if x is y:
            j = j[j > i]
        j = j[(r_y[j] == r_x[i]).reshape(len(j), r_x.shape[1] // BAND, BAND).all(axis=2).argmax(axis=1) == turn]
        if len(j):
            rows = np.broadcast_to(r_x[i], (len(j), r_x.shape[1]))
            j = j[_could_pass(rows, r_y[j], np.full(len(j), n_x[i]), n_y[j], threshold)]
        if len(j):
            likely.append((i, j))

    def sets_of(tile: pa.Table, rows: list[int]) -> dict[int, np.ndarray]:
        texts = tile["text"].take(pa.array(rows, pa.int64())).to_pylist()
        return dict(zip(rows, shingle_sets([v.encode() for v in texts], shingle)))

    sets_x = sets_of(x, [i for i, _ in likely])
    sets_y = sets_of(y, sorted({k for _, j in likely for k in j.tolist()}))
    left, right = [], []
    for i, j in likely:
        j = j[_reaches(_common(sets_x[i], [sets_y[k] for k in j.tolist()]), n_x[i], n_y[j], threshold)]
        left += [i] * len(j)
        right += j.tolist()
    return pa.table({"a": x["node"].take(pa.array(left, pa.int64())), "b": y["node"].take(pa.array(right, pa.int64()))})


def _common(one: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """How many members of a sorted set each of the other (not empty) sets has."""
    members = np.concatenate(others)
    found = one[np.minimum(np.searchsorted(one, members), len(one) - 1)] == members
    return np.add.reduceat(found.astype(np.int64), np.cumsum([0, *map(len, others[:-1])]))


def _reaches(common: np.ndarray, n_x: int, n_y: np.ndarray, threshold: float) -> np.ndarray:
    return 10_000 * common >= round(threshold * 10_000) * (n_x + n_y - common)


def _confirmed(pairs: DataFrame, texts: DataFrame, shingle: int, threshold: float) -> DataFrame:
    """The pairs (a, b) whose full shingle sets reach the threshold."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: tuple = (None, None)
        for part, ours in chunks(batches, "text_a", 1 << 20):
            sets = shingle_sets(ours, shingle)
            good = []
            for mine, b, text in zip(sets, part.column("b").to_pylist(), part.column("text_b")):
                if known[0] != b:
                    known = b, shingle_sets([text.as_buffer().to_pybytes()], shingle)[0]
                good.append(bool(_reaches(_common(known[1], [mine]), len(mine), len(known[1]), threshold)[0]))
            yield part.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    side = lambda c: texts.select(F.col("node").alias(c), F.col("text").alias(f"text_{c}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(check, "a binary, b binary")
