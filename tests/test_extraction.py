"""Extracting archives to files.  All archives are made up for these tests."""

from __future__ import annotations

import hashlib
import io
import warnings
import zipfile

import pytest

from flightlab.sources.extraction import extract_contents, extract_paths, file_name

MEMBERS = [("2001.csv", b"a,b\r\n1,2"), ("extras/", b""), ("extras/empty.csv", b""), ("../../up.txt", b"up"), ("/root.txt", b"root"), ("..", b"dots"),
           ("extras", b"a file named like a folder"), ("näme.csv", bytes(range(256)) * 40), ("long" * 80, b"x"), ("2001.csv", b"the last one counts")]


def zipped(members, large=False):
    """A ZIP file; ``large`` gives it the fields for members of more than 4 GiB."""
    out = io.BytesIO()
    with warnings.catch_warnings():
        warnings.simplefilter("ignore")
        with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as archive:
            for name, content in members:
                with archive.open(zipfile.ZipInfo(name), "w", force_zip64=large) as member:
                    member.write(content)
    return out.getvalue()


def assert_extracted(found, folder, expected):
    rows = {(r["archive_id"], r["member"]): (r["size"], r["sha256"]) for r in found.collect()}
    assert rows == {key: (len(content), hashlib.sha256(content).hexdigest()) for key, content in expected.items()}
    files = {p: p.read_bytes() for p in folder.rglob("*") if p.is_file() and not p.name.endswith(".crc")}
    named = {folder / "files" / str(number) / file_name(member): content for (number, member), content in expected.items()}
    assert {p: c for p, c in files.items() if "listing" not in p.parts} == named


def test_every_member_becomes_a_file_in_its_archives_folder(spark, tmp_path):
    archives = spark.createDataFrame([(1, zipped(MEMBERS)), (2, zipped(MEMBERS[:1])), (3, zipped([]))], "archive_id long, content binary")
    expected = {(1, name): content for name, content in MEMBERS if not name.endswith("/")} | {(2, "2001.csv"): MEMBERS[0][1]}
    assert_extracted(extract_contents(archives, str(tmp_path / "out")), tmp_path / "out", expected)
    assert_extracted(extract_contents(archives, str(tmp_path / "again")), tmp_path / "again", expected)
    assert [p.name for p in tmp_path.iterdir() if p.name.endswith(".txt")] == []
    with pytest.raises(FileExistsError):
        extract_contents(archives, str(tmp_path / "out"))


def test_archives_on_storage_are_read_member_by_member(spark, tmp_path):
    (tmp_path / "large.zip").write_bytes(zipped(MEMBERS, large=True))
    paths = spark.createDataFrame([(7, str(tmp_path / "large.zip"))], "archive_id long, path string")
    expected = {(7, name): content for name, content in MEMBERS if not name.endswith("/")}
    assert_extracted(extract_paths(paths, str(tmp_path / "out")), tmp_path / "out", expected)


def test_damaged_member_is_an_error(spark, tmp_path):
    content = bytearray(zipped([("a", b"0123456789" * 50)]))
    content[content.index(b"PK\x01\x02") + 16] ^= 1  # the stored checksum
    archives = spark.createDataFrame([(1, bytes(content))], "archive_id long, content binary")
    with pytest.raises(Exception, match="CRC"):
        extract_contents(archives, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()
