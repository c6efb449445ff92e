"""SentencePiece encoding that keeps the place of every piece in the original text, and decoding.

The text is normalised here, through the model's compiled character map, while the source byte of every
normalised byte is recorded.  The library then splits the normalised text, and each piece is projected back
to original bytes.  A vocabulary without a piece that runs into the next word lets words be encoded on
their own, each distinct one once.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType
from sentencepiece import sentencepiece_model_pb2

from flightlab.llm.words import chunks

SPACE = "▁"
_WORDS = re.compile(f"{SPACE}*[^{SPACE}]*")
#: Bytes that a generation of cached words takes, about, and characters of a word too long to be kept.
_CACHED_BYTES = 12 << 20
_LONG_WORD = 200


class CharacterMap:
    """The replacement rules of a normaliser: a double-array trie over UTF-8 bytes whose leaves point to
    replacements that end in a zero byte."""

    def __init__(self, compiled: bytes) -> None:
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled[4:4 + size], np.uint32).tolist()
        self.replacements = compiled[4 + size:]

    def longest(self, data: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest rule that matches at a byte."""
        found, node, units = None, 0, self.units
        node ^= _offset(units[0])
        for length, byte in enumerate(memoryview(data)[at:], 1):
            node ^= byte
            if node >= len(units) or units[node] & 0x800000FF != byte:
                break
            unit = units[node]
            node ^= _offset(unit)
            if unit >> 8 & 1:
                start = units[node] & 0x7FFFFFFF
                found = length, self.replacements[start:self.replacements.index(0, start)]
        return found


def _offset(unit: int) -> int:
    return unit >> 10 << ((unit & 1 << 9) >> 6)


class _Words(dict):
    """Ids of words as bytes, encoded when first asked for.  Once full, the words become the older generation, of which
    those that are asked for again are kept."""

    def __init__(self, splitter: sentencepiece.SentencePieceProcessor) -> None:
        super().__init__()
        self.splitter, self.older, self.size = splitter, {}, 0

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            ids = array("i", self.splitter.encode(word)).tobytes()
        if len(word) <= _LONG_WORD:
            if self.size >= _CACHED_BYTES:
                self.older, self.size = dict(self), 0
                self.clear()
            self[word] = ids
            self.size += 130 + 2 * len(word) + len(ids)
        return ids


class Tokenizer:
    """A SentencePiece model from its serialised form."""

    def __init__(self, model: bytes) -> None:
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        spec = proto.normalizer_spec
        if any(p.type == p.USER_DEFINED for p in proto.pieces) or proto.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("models with user-defined pieces or word-end marks are not supported")
        self.decoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.map = CharacterMap(spec.precompiled_charsmap) if spec.precompiled_charsmap else None
        self.prefix, self.squeeze, self.escape = spec.add_dummy_prefix, spec.remove_extra_whitespaces, spec.escape_whitespaces
        self.space = (SPACE if self.escape else " ").encode()
        spec.precompiled_charsmap = b""
        spec.name, spec.add_dummy_prefix, spec.remove_extra_whitespaces, spec.escape_whitespaces = "identity", False, False, False
        self.splitter = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
        self.lengths = np.array([1 if p.type == p.BYTE else len(p.piece.encode()) for p in proto.pieces], np.int64)
        self.unknown = None if proto.trainer_spec.byte_fallback else self.splitter.unk_id()
        self.by_word = (self.unknown is None and self.escape and proto.trainer_spec.model_type == 2
                        and not any(re.search(f"[^{SPACE}]{SPACE}", p.piece) for p in proto.pieces))
        self.words = _Words(self.splitter)

    def normalise(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text, and for each of its bytes (and its end) the original byte it comes from."""
        data = text.encode("utf-8", "replace")
        if self.map is None and not self.squeeze:
            raw = np.frombuffer(data, np.uint8)
            sizes = np.where(raw == 32, len(self.space), 1)
            source = np.repeat(np.arange(len(raw) + 1, dtype=np.int32), np.append(sizes, 1))
            if self.prefix and data:
                source = np.concatenate((np.zeros(len(self.space), np.int32), source))
            out = data.replace(b" ", self.space)
            return ((self.space if self.prefix and data else b"") + out).decode(), source
        return self._normalise_by_rule(data)

    def _normalise_by_rule(self, data: bytes) -> tuple[str, np.ndarray]:
        parts: list[tuple[int, int, bytes]] = []
        at = 0
        while at < len(data):
            rule = self.map.longest(data, at) if self.map else None
            size = 1 if data[at] < 0x80 else 2 if data[at] < 0xE0 else 3 if data[at] < 0xF0 else 4
            length, value = rule or (size, data[at:at + size])
            parts.append((at, at + length, value))
            at += length
        if self.squeeze:
            while parts and parts[0][2] in (b" ", b""):
                parts.pop(0)
        out, source, space = bytearray(), [], self.squeeze
        if self.prefix and parts:
            out += self.space
            source += [parts[0][0]] * len(self.space)
        for start, end, value in parts:
            if self.squeeze and space:
                value = value.lstrip(b" ")
            if value:
                for byte in value:
                    piece = self.space if byte == 32 else bytes([byte])
                    out += piece
                    source += [start] * len(piece)
                space = value.endswith(b" ")
            last = end
        if self.squeeze:
            while out.endswith(self.space):
                del out[-len(self.space):]
                last = source[-len(self.space)]
                del source[-len(self.space):]
        return out.decode(), np.array([*source, last if parts else 0], np.int64)

    def split(self, normal: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a normalised text and the length of each piece in normalised bytes."""
        if self.by_word:
            ids = np.frombuffer(b"".join(map(self.words.__getitem__, _WORDS.findall(normal))), np.int32)
        else:
            ids = np.array(self.splitter.encode(normal), np.int32)
        lengths = self.lengths[ids]
        if self.unknown is not None and (ids == self.unknown).any():
            lengths = np.array([len(p.encode()) for p in self.splitter.encode(normal, return_type=str)], np.int64)
        return ids, lengths

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids, and the first and the end byte of each piece in the original text."""
        normal, source = self.normalise(text)
        ids, lengths = self.split(normal)
        ends = np.cumsum(lengths)
        return ids, source[ends - lengths], source[ends]

    def decode(self, ids: np.ndarray) -> str:
        return self.decoder.decode(ids)


@lru_cache(maxsize=2)
def _loaded(model: bytes) -> Tokenizer:
    return Tokenizer(model)


def read_model(path: str) -> bytes:
    """The bytes of a model file that the driver can open."""
    with open(path, "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, model: bytes, text: str = "text", places: bool = True, decoded: str | None = None) -> DataFrame:
    """Adds ``ids``, the ids of the whole text without begin and end ids.  With ``places`` it adds ``starts`` and
    ``ends``, the original bytes that each piece covers, and with ``decoded`` a column of that name with the text that
    the ids stand for.

    A null text is empty and has no ids.  The pieces of a text follow each other; a mark that stands for no
    original byte covers none.  Columns of these names are replaced.  Texts are encoded a megabyte at a time.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    lists = ["ids", "starts", "ends"] if places else ["ids"]
    added = [*lists, *([decoded] if decoded else [])]
    kept = [c for c in docs.columns if c not in added]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _loaded(shared.value)
        for part, values in chunks(batches, text, 1 << 20):
            found = [[x.astype(np.int32) for x in tokenizer.encode(value.decode())[:len(lists)]] for value in values]
            offsets = pa.array(np.cumsum([0, *(len(x[0]) for x in found)]), pa.int32())
            columns = [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([f[i] for f in found]))) for i in range(len(lists))]
            if decoded:
                columns.append(pa.array([tokenizer.decode(x[0]) for x in found], pa.string()))
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), *columns], names=[*kept, *added])

    source = docs.select(*dict.fromkeys([*kept, text]))
    fields = [*(StructField(c, ArrayType(IntegerType())) for c in lists), *([StructField(decoded, StringType())] if decoded else [])]
    return source.mapInArrow(encode, StructType([*(docs.schema[c] for c in kept), *fields]))


def decode_ids(rows: DataFrame, model: bytes, ids: str = "ids", out: str = "decoded") -> DataFrame:
    """Adds the text that the ids stand for; null or empty ids give an empty text."""
    shared = rows.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        tokenizer = _loaded(shared.value)
        return pa.array([tokenizer.decode(np.asarray(x.values)) if x.is_valid else "" for x in lists], pa.string())

    return rows.withColumn(out, decode(F.col(ids)))
