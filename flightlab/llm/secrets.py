"""Secrets in texts: patterns for named secrets, and structure for encoded keys and signed tokens.

A long base64 or hex run is often harmless.  It is reported as a key or token only when its decoded
bytes parse as one: nested lengths that fill the run exactly, or a token header that names its algorithm.
"""

from __future__ import annotations

import base64
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds in the order in which spans of one start are listed.
KINDS = ("assign", "access", "hex", "key", "token")

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ASSIGN_HINTS = ("passw", "secret", "token", "api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
_HEX_KEY = re.compile(r"(?<![0-9A-Za-z])(?:[0-9a-f]{64,}|[0-9A-F]{64,})(?![0-9A-Za-z])")
#: The first line of what may be a key: tagged sequences start with M in base64, and OpenSSH's layout with b.
_KEY_LINE = re.compile(r"[Mb](?:(?<![A-Za-z0-9+/].)|(?<=\\[nrt].))[A-Za-z0-9+/]{39,}")
_BASE64 = re.compile(r"[A-Za-z0-9+/]+")
#: A line break, also one written with backslashes, and the indentation of the next line.
_BREAK = re.compile(r"[\x20\t]*(?:\r?\n|(?:\\+r)?\\+n)[\x20\t]*")
_KEY_START = re.compile(rb"\x30(?:[\0-\x7F]|\x81.|\x82..|\x83.{3}|\x84.{4})\x02\x01[\0\1]|openssh-key", re.S)
_TOKEN = re.compile(r"eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*")
_OPENSSH = b"openssh-key-v1\0"

_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def find_secrets(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The id and ``spans`` of each document: ``kind``, ``start`` and ``end`` (code points, end exclusive), by
    start and then in the order of ``KINDS``.

    ``assign`` is a named secret with a value of 12 or more characters, ``access`` an access key id of 18 or
    more, ``hex`` a lower-case hex run of 16 or more; ``key`` is a private key in base64 or hex and ``token`` a
    signed token.  A null text is empty.  Every row gives one row, repeated rows included.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [secret_spans(x.as_py() or "") for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([[dict(zip(("kind", "start", "end"), s)) for s in x] for x in found], _SPANS)],
                names=["id", "spans"])

    kind = docs.schema[id].dataType.simpleString()
    return docs.select(F.col(id).alias("id"), F.col(text).alias("text")).mapInArrow(
        scan, f"id {kind}, spans array<struct<kind:string,start:long,end:long>>").withColumnRenamed("id", id)


def secret_spans(text: str) -> list[tuple[str, int, int]]:
    """All spans of one text."""
    folded = text.lower()
    spans = [("hex", *m.span()) for m in _HEX.finditer(text)]
    if any(hint in folded for hint in _ASSIGN_HINTS):
        spans += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        spans += [("access", *m.span()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 18]
    if "eyJ" in text:
        spans += [("token", *m.span()) for m in _TOKEN.finditer(text) if is_token(m[0])]
    spans += [("key", *span) for span in _encoded_keys(text)]
    spans += [("key", *m.span()) for m in _HEX_KEY.finditer(text) if len(m[0]) % 2 == 0 and is_key(bytes.fromhex(m[0]))]
    return sorted(set(spans), key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def _encoded_keys(text: str) -> Iterator[tuple[int, int]]:
    """The spans of private keys in base64, on one line or several.  A key ends where its own length says, so text
    that follows it is no part of it."""
    last = 0
    for first in _KEY_LINE.finditer(text):
        start = first.start()
        if start < last or not _KEY_START.match(base64.b64decode(text[start:start + 16])):
            continue
        lines, at = [], start
        while line := _BASE64.match(text, at):
            lines.append(line.span())
            if not (gap := _BREAK.match(text, line.end())):
                break
            at = gap.end()
        run = "".join(text[a:b] for a, b in lines)
        data = base64.b64decode(run + "A" * (-len(run) % 4))[:len(run) * 3 // 4]
        size = _key_size(data)
        left = -(-size * 4 // 3)
        if left > len(run) or not is_key(data[:size]):
            continue
        padding = -left % 4
        for a, b in lines:
            if left <= b - a:
                last = a + left
                break
            left -= b - a
        while padding and text[last:last + 1] == "=":
            last, padding = last + 1, padding - 1
        yield start, last


def _key_size(data: bytes) -> int:
    """The bytes that a key takes by its own lengths; all of them if an OpenSSH key is cut off."""
    if data.startswith(_OPENSSH):
        at = _counted_strings(data, len(_OPENSSH), 3)
        keys = int.from_bytes(data[at:at + 4], "big") if at else 0
        return _counted_strings(data, at + 4, keys + 1) or len(data) if at else len(data)
    more = data[1] & 0x7F if data[1] & 0x80 else 0
    return 2 + more + (int.from_bytes(data[2:2 + more], "big") if more else data[1])


def is_token(run: str) -> bool:
    """Whether the first part decodes to a JSON header that names a signing algorithm."""
    head = run.split(".")[0]
    try:
        header = json.loads(base64.urlsafe_b64decode(head + "=" * (-len(head) % 4)))
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def is_key(data: bytes) -> bool:
    """Whether the bytes are a private key: a tagged sequence whose nested lengths fill it exactly and that
    starts with a version number, or the layout that OpenSSH writes."""
    if data.startswith(_OPENSSH):
        return _counted_strings(data, len(_OPENSSH), 3) is not None
    outer = _elements(data)
    if not outer or len(outer) != 1 or outer[0][0] != 0x30:
        return False
    parts = _elements(outer[0][1])
    if not parts or len(parts) < 3 or parts[0][0] != 2 or parts[0][1] not in (b"\0", b"\1"):
        return False
    tags = [tag for tag, _ in parts]
    numbers = len(tags) >= 6 and set(tags) == {2}
    curve = tags[1] == 4 and set(tags[2:]) <= {0xA0, 0xA1}
    wrapped = tags[1] == 0x30 and tags[2] == 4 and bool(_elements(parts[1][1]))
    return numbers or curve or wrapped


def _elements(data: bytes) -> list[tuple[int, bytes]] | None:
    """The tagged elements that fill the bytes exactly, or None."""
    out, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size, at = data[at], data[at + 1], at + 2
        if size & 0x80:
            more = size & 0x7F
            if not 1 <= more <= 4 or at + more > len(data):
                return None
            size, at = int.from_bytes(data[at:at + more], "big"), at + more
        if at + size > len(data):
            return None
        out.append((tag, data[at:at + size]))
        at += size
    return out


def _counted_strings(data: bytes, at: int, count: int) -> int | None:
    """The place after ``count`` strings that each follow their 4-byte length, or None if one runs over."""
    for _ in range(count):
        if at + 4 > len(data):
            return None
        at += 4 + int.from_bytes(data[at:at + 4], "big")
        if at > len(data):
            return None
    return at
