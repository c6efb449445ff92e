"""Extracting the members of ZIP archives to files, byte for byte.

Members are streamed from the archive to their files in pieces, so neither an archive on storage nor a member is ever held
whole, and both may be larger than 2 GiB.
"""

from __future__ import annotations

import hashlib
import zipfile
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlab.session import share_package
from flightlab.sources.versions import publish

PIECE = 4 << 20
EXTRACTED = "archive_id bigint, member string, size bigint, sha256 string"


def file_name(member: str) -> str:
    """A file name of its own for each stored name, which stays in its folder: separators and other special characters are
    percent-encoded, and long names end in a digest."""
    safe = quote(member, safe=" ").replace("~", "%7E")
    if not safe.strip("."):
        safe = safe.replace(".", "%2E") or "~"
    return safe if len(safe) <= 200 else f"{safe[:130]}~{hashlib.sha256(member.encode('utf-8', 'surrogatepass')).hexdigest()}"


def _opened(path: str) -> tuple[fs.FileSystem, str]:
    if "://" in path:
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), path.removeprefix("file:")


def _files(archive: zipfile.ZipFile) -> dict[str, zipfile.ZipInfo]:
    """The members that are files; of those with one name, the last."""
    return {info.filename: info for info in archive.infolist() if not info.filename.endswith("/")}


def _write(archive_id: int, archive: zipfile.ZipFile, members: Iterable[zipfile.ZipInfo], folder: str) -> pa.RecordBatch:
    """Write members to files.  A member that does not have its stored checksum is an error."""
    storage, at = _opened(folder)
    rows = []
    storage.create_dir(f"{at}/{archive_id}", recursive=True)
    for info in members:
        digest, size = hashlib.sha256(), 0
        with archive.open(info) as source, storage.open_output_stream(f"{at}/{archive_id}/{file_name(info.filename)}") as target:
            while piece := source.read(PIECE):
                target.write(piece)
                digest.update(piece)
                size += len(piece)
        rows.append((archive_id, info.filename, size, digest.hexdigest()))
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)],
                                      ["archive_id", "member", "size", "sha256"])


def _published(spark: SparkSession, out_dir: str, rows_for) -> DataFrame:
    """Run an extraction; ``out_dir`` appears once all its files are written."""
    publish(spark, out_dir, lambda path: rows_for(f"{path}/files").write.parquet(f"{path}/listing"))
    return spark.read.schema(EXTRACTED).parquet(f"{out_dir}/listing")


def extract_contents(archives: DataFrame, out_dir: str) -> DataFrame:
    """Extract archives given by ``archive_id`` and ``content`` to ``out_dir/files/<archive_id>/``.

    Returns number, stored name, length and SHA-256 digest of each file written (also kept in ``out_dir/listing``).  Each
    archive is unpacked where it is read, so that its bytes are not shuffled.
    """
    def extract(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, content in zip(batch.column("archive_id").to_pylist(), batch.column("content")):
                with zipfile.ZipFile(pa.BufferReader(content.as_buffer())) as archive:
                    yield _write(number, archive, _files(archive).values(), folder)

    rows = archives.select("archive_id", "content")
    return _published(archives.sparkSession, out_dir, lambda folder: rows.mapInArrow(lambda x: extract(x, folder), EXTRACTED))


def extract_paths(paths: DataFrame, out_dir: str) -> DataFrame:
    """Extract archives of any size given by ``archive_id`` and ``path``, as ``extract_contents`` does.

    Tasks read an archive's directory, then only the bytes of the members dealt to them, so the members of one archive are
    extracted side by side.
    """
    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, path in zip(batch.column("archive_id").to_pylist(), batch.column("path").to_pylist()):
                storage, at = _opened(path)
                with storage.open_input_file(at) as file, zipfile.ZipFile(file) as archive:
                    names = list(_files(archive))
                yield pa.RecordBatch.from_pydict({"archive_id": pa.array([number] * len(names), pa.int64()),
                                                  "path": pa.array([path] * len(names), pa.string()), "member": pa.array(names, pa.string())})

    def extract(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, path, member in zip(*(batch.column(c).to_pylist() for c in ("archive_id", "path", "member"))):
                storage, at = _opened(path)
                with storage.open_input_file(at) as file, zipfile.ZipFile(file) as archive:
                    yield _write(number, archive, [_files(archive)[member]], folder)

    spark = paths.sparkSession
    share_package(spark)
    dealt = paths.select("archive_id", "path").mapInArrow(members, "archive_id bigint, path string, member string")
    # A fixed number of partitions, as small rows would otherwise be merged into one task.
    dealt = dealt.repartition(max(2, 2 * spark.sparkContext.defaultParallelism), F.xxhash64("archive_id", "member"))
    return _published(spark, out_dir, lambda folder: dealt.mapInArrow(lambda x: extract(x, folder), EXTRACTED))
