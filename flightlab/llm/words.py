"""Words of many texts as numpy hashes, for the operators that compare word sequences.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return.  Texts are handled in chunks of a few megabytes, so memory does not grow with a partition.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 4 << 20
_PIECE = 1 << 20
_LONG_WORD = 1024

_SPACE = re.compile(rb"[ \t-\r]")
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_random = np.random.default_rng(20240229)
_BYTE = _random.integers(1, 2**63, 256, dtype=np.uint64)
_PLACE = _random.integers(0, 2**63, _LONG_WORD, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_A, _B, _C = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93))


def combine(a: np.ndarray, b: np.ndarray, seed: int = 0) -> np.ndarray:
    """One 64-bit hash of each ordered pair (a, b)."""
    x = a * _A + b * _B + np.uint64(seed)
    x ^= x >> np.uint64(32)
    x *= _C
    x ^= x >> np.uint64(29)
    return x


def _piece_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first byte of each word."""
    edges = np.flatnonzero(np.diff(_IS_SPACE[data], prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64), starts
    lengths = ends - starts
    inside = np.flatnonzero(~_IS_SPACE[data])
    first = np.cumsum(lengths) - lengths
    place = np.arange(len(inside)) - np.repeat(first, lengths)
    values = _BYTE[data[inside]] * _PLACE[np.minimum(place, _LONG_WORD - 1)]
    hashes = np.add.reduceat(values, first)
    for i in np.flatnonzero(lengths >= _LONG_WORD):
        digest = hashlib.blake2b(data[starts[i]:ends[i]].tobytes(), digest_size=8).digest()
        hashes[i] = np.frombuffer(digest, np.uint64)[0]
    return combine(hashes, lengths.astype(np.uint64)), starts


def word_hashes(texts: list[bytes], lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts in order, and the index of each text's first word (with a
    final entry for the end).  ``lower`` folds A-Z first."""
    hashes: list[np.ndarray] = []
    counts = np.zeros(len(texts) + 1, np.int64)
    group: list[int] = []
    size = 0

    def flush() -> None:
        nonlocal group, size
        if group:
            data = np.frombuffer(b"\n".join([*(texts[i] for i in group), b""]), np.uint8)
            found, starts = _piece_hashes(_LOWER[data] if lower else data)
            ends = np.cumsum([len(texts[i]) + 1 for i in group])
            counts[np.array(group) + 1] = np.diff(np.searchsorted(starts, ends), prepend=0)
            hashes.append(found)
            group, size = [], 0

    for i, text in enumerate(texts):
        if len(text) <= _PIECE:
            group.append(i)
            size += len(text)
            if size > _PIECE:
                flush()
            continue
        flush()
        at = 0
        while at < len(text):
            gap = _SPACE.search(text, at + _PIECE)
            end = gap.end() if gap else len(text)
            data = np.frombuffer(text[at:end], np.uint8)
            found, _ = _piece_hashes(_LOWER[data] if lower else data)
            hashes.append(found)
            counts[i + 1] += len(found)
            at = end
    flush()
    return np.concatenate(hashes) if hashes else np.empty(0, np.uint64), np.cumsum(counts)


def window_hashes(words: np.ndarray, width: int, seed: int = 0) -> np.ndarray:
    """Hash of each ``width`` consecutive words, one per starting word; windows of powers of two
    are doubled up and joined, so the cost grows with the logarithm of the width."""
    n = len(words) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    power, span, out, at = words, 1, None, 0
    while True:
        if width & span:
            part = power[at:at + n]
            out = part if out is None else combine(out, part, seed + span)
            at += span
        if span * 2 > width:
            return combine(out, out, seed) if width == 1 else out
        power = combine(power[:-span], power[span:], seed + 1)
        span *= 2


def inside_one_text(first: np.ndarray, width: int) -> np.ndarray:
    """For each window start of the concatenated words, whether the window stays in one text."""
    n = int(first[-1]) - width + 1
    if n <= 0:
        return np.zeros(0, bool)
    good = np.ones(n, bool)
    for end in first[1:-1]:
        good[max(0, end - width + 1):end] = False
    return good


def chunks(batches: Iterable[pa.RecordBatch], text: str,
           limit: int = CHUNK_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Slices of the record batches holding at most ``limit`` text bytes (one row at least), with
    their texts as bytes; a null text is empty."""
    for batch in batches:
        column = batch.column(batch.schema.get_field_index(text))
        # Only the texts of one slice at a time become Python objects.
        sizes = np.cumsum([0, *pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)])
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(sizes, sizes[at] + limit, side="right")) - 1)
            part = batch.slice(at, end - at)
            yield part, [x or b"" for x in _binary(column.slice(at, end - at))]
            at = end
    # Workers stay for later tasks, so what this one needed goes back.
    pa.default_memory_pool().release_unused()


def _binary(column: pa.Array) -> list[bytes | None]:
    return column.cast(pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()).to_pylist()
