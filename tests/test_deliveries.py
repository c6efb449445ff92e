"""Archive jobs against a plain-Python reading of the same ZIP files."""

from __future__ import annotations

import hashlib
import io
import zipfile

import pyarrow.parquet as pq
import pytest

from flightlab.plans import deliveries
from flightlab.schema import FLIGHT_COLUMNS, FLIGHT_NAMES, FLIGHT_SCHEMA
from flightlab.sources.versions import read_parts


def _archives(tables_dir):
    t = pq.read_table(f"{tables_dir}/archives.parquet", columns=["archive_name", "content"])
    return list(zip(t.column("archive_name").to_pylist(), t.column("content").to_pylist()))


def _members(tables_dir):
    for name, content in _archives(tables_dir):
        with zipfile.ZipFile(io.BytesIO(content)) as zf:
            for info in zf.infolist():
                if not info.filename.endswith("/"):
                    yield name, info.filename, zf.read(info)


def _split_lines(data: bytes) -> list[str]:
    if not data:
        return []
    parts = data.split(b"\n")
    if parts[-1] == b"":
        parts.pop()
    return [(p[:-1] if p.endswith(b"\r") else p).decode("latin-1") for p in parts]


def _selected(tables_dir):
    by_archive: dict[str, list[tuple[str, bytes]]] = {}
    for archive, member, data in _members(tables_dir):
        by_archive.setdefault(archive, []).append((member, data))
    for archive, members in by_archive.items():
        names = sorted(members, key=lambda m: m[0].encode())
        stop = [i for i, (n, _) in enumerate(names) if n == "airport.csv"]
        for member, data in names[: stop[0]] if stop else names:
            yield archive, member, data


def _to_int(text):
    try:
        return int(text)
    except ValueError:
        return None


def _records(tables_dir):
    for archive, member, data in _selected(tables_dir):
        lines = _split_lines(data)
        if not lines:
            continue
        header = lines[0].split(",")
        for no, line in enumerate(lines[1:], start=2):
            if not line:
                continue
            fields = line.split(",")
            values = {}
            for name, kind in FLIGHT_COLUMNS:
                v = fields[header.index(name)] if name in header and header.index(name) < len(fields) else None
                v = None if v in (None, "", "NA") else v
                values[name] = _to_int(v) if (kind == "int" and v is not None) else v
            yield (archive, member, no, *[values[n] for n in FLIGHT_NAMES]), len(fields), len(header)


@pytest.fixture(params=["sf001", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def test_unpack_archives(spark, tables):
    expected = [(a, m, i + 1, line) for a, m, data in _members(tables) for i, line in enumerate(_split_lines(data))]
    got = [tuple(r) for r in deliveries.unpack_archives(spark, tables).collect()]
    assert _sorted(got) == _sorted(expected)


def test_select_flight_files(spark, tables):
    expected = [(a, m, len(d)) for a, m, d in _selected(tables)]
    got = [tuple(r) for r in deliveries.select_flight_files(spark, tables).collect()]
    assert _sorted(got) == _sorted(expected)
    assert all(m < "airport.csv" for _, m, _ in got)


def test_read_flight_files(spark, tables):
    expected = [r for r, _, _ in _records(tables)]
    df = deliveries.read_flight_files(spark, tables)
    assert df.columns == ["archive_name", "member", "line_no"] + FLIGHT_NAMES
    assert _sorted([tuple(r) for r in df.collect()]) == _sorted(expected)


def test_malformed_lines(spark, tables):
    expected = [(r[0], r[1], r[2], n, h) for r, n, h in _records(tables) if n != h]
    got = [tuple(r) for r in deliveries.malformed_lines(spark, tables).collect()]
    assert _sorted(got) == _sorted(expected)


def test_header_drift_report(spark, tables):
    expected = []
    for archive, member, data in _selected(tables):
        lines = _split_lines(data)
        if not lines or lines[0].split(",") == FLIGHT_NAMES:
            continue
        header = lines[0].split(",")
        missing = [n for n in FLIGHT_NAMES if n not in header]
        extra = [n for n in header if n not in FLIGHT_NAMES]
        same = [n for n in header if n in FLIGHT_NAMES] == [n for n in FLIGHT_NAMES if n in header]
        expected.append((archive, member, missing, extra, same))
    got = [(r[0], r[1], list(r[2]), list(r[3]), r[4]) for r in deliveries.header_drift_report(spark, tables).collect()]
    assert sorted(got) == sorted(expected)


def test_resent_members(spark, tables):
    first: dict[str, tuple[str, str]] = {}
    expected = []
    for archive, member, data in sorted(_selected(tables), key=lambda r: (r[0].encode(), r[1].encode())):
        if not data:
            continue
        key = hashlib.sha256(data).hexdigest()
        if key in first:
            expected.append((archive, member, *first[key]))
        else:
            first[key] = (archive, member)
    got = [tuple(r) for r in deliveries.resent_members(spark, tables).collect()]
    assert sorted(got) == sorted(expected)


def test_profile_files_counts(spark, tables):
    records = [r for r, _, _ in _records(tables)]
    prof = {r["column"]: r for r in deliveries.profile_files(spark, tables).collect()}
    assert list(prof) == FLIGHT_NAMES
    for i, name in enumerate(FLIGHT_NAMES):
        values = [r[3 + i] for r in records]
        present = [v for v in values if v is not None]
        assert prof[name]["count"] == len(present)
        assert prof[name]["nulls"] == len(values) - len(present)
        if prof[name]["kind"] == "numeric" and present:
            assert prof[name]["min"] == min(present) and prof[name]["max"] == max(present)
        if prof[name]["kind"] == "text" and present:
            counts: dict[str, int] = {}
            for v in present:
                counts[v] = counts.get(v, 0) + 1
            top = min(counts, key=lambda v: (-counts[v], v))
            assert (prof[name]["top"], prof[name]["freq"], prof[name]["distinct"]) == (top, counts[top], len(counts))


def test_append_deliveries_keeps_every_row(spark, sf001, tmp_path):
    out = deliveries.append_deliveries(spark, sf001, out_dir=str(tmp_path / "combined"))
    flights = spark.read.parquet(f"{sf001}/flights.parquet")
    records = deliveries.read_flight_files(spark, sf001)
    assert out.columns == FLIGHT_NAMES
    assert out.count() == flights.count() + records.count()
    assert out.exceptAll(flights.select(*FLIGHT_NAMES).unionByName(records.select(*FLIGHT_NAMES))).count() == 0


def test_ingest_archives_cleans_records_and_resumes(spark, sf001, tmp_path):
    from flightlab.operators.cleaning import clean_flights

    job = str(tmp_path / "job")
    out = deliveries.ingest_archives(spark, sf001, job_dir=job, csv_out=str(tmp_path / "csv1"))
    expected = clean_flights(deliveries.read_flight_files(spark, sf001).select(*FLIGHT_NAMES))
    assert out.count() == expected.count()
    assert out.exceptAll(expected).count() == 0
    raw_rows = read_parts(spark, f"{job}/raw", FLIGHT_SCHEMA, "records").count()
    again = deliveries.ingest_archives(spark, sf001, job_dir=job, csv_out=str(tmp_path / "csv2"))
    assert read_parts(spark, f"{job}/raw", FLIGHT_SCHEMA, "records").count() == raw_rows
    assert again.count() == out.count()
    with pytest.raises(Exception):
        deliveries.ingest_archives(spark, sf001, job_dir=job, csv_out=str(tmp_path / "csv2"))


def test_csv_folder_reads_files_before_the_stop_name(spark, sf001, tmp_path):
    folder = tmp_path / "yearly"
    folder.mkdir()
    archive, members = None, {}
    for a, m, data in _members(sf001):
        if archive is None:
            archive = a
        if a == archive:
            members[m] = data
    for m, data in members.items():
        if "/" not in m:
            (folder / m).write_bytes(data)
    # A made-up file sorting after the stop name must be ignored.
    (folder / "zz.csv").write_bytes(b"Year\n1999\n")
    expected = [r[2:] for r, _, _ in _records(sf001) if r[0] == archive]
    df = deliveries.read_flight_csv_folder(spark, str(folder))
    got = [tuple(r)[2:] for r in df.collect()]
    assert _sorted(got) == _sorted(expected)
    assert {r["member"] for r in df.select("member").distinct().collect()} == {
        m for m in members if m.endswith(".csv") and m < "airport.csv" and "/" not in m and members[m]}
    prof = {r["column"]: r for r in deliveries.profile_csv_folder(spark, str(folder)).collect()}
    assert prof["Year"]["count"] == len(expected)


def test_ingest_resumes_after_a_partial_run(spark, sf001, tmp_path):
    from pyspark.sql import functions as F

    job = str(tmp_path / "job")
    archives = spark.read.parquet(f"{sf001}/archives.parquet")
    first = archives.select("archive_name").orderBy("archive_name").first()[0]
    # A run that knew the first archive only.
    deliveries.ingest_raw(spark, archives.filter(F.col("archive_name") == first), f"{job}/raw")
    deliveries.ingest_archives(spark, sf001, job_dir=job, csv_out=str(tmp_path / "csv"))
    raw = read_parts(spark, f"{job}/raw", FLIGHT_SCHEMA, "records")
    expected = deliveries.read_flight_files(spark, sf001).select(*FLIGHT_NAMES)
    assert raw.count() == expected.count()
    assert raw.exceptAll(expected).count() == 0 and expected.exceptAll(raw).count() == 0
