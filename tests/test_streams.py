"""Streaming jobs: files arrive in two waves (a stop and a restart in between); the final
outputs equal the batch jobs' results over the whole table."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from flightlab.plans import cleaning, deliveries, reports, streams


def _land(table, folder, parts: int, first: int, total: int):
    """Write rows [first, total) of ``parts`` equal slices of ``table`` as arriving files."""
    folder.mkdir(exist_ok=True)
    step = -(-table.num_rows // parts)
    for i in range(first, total):
        pq.write_table(table.slice(i * step, step), folder / f"part-{i:03d}.parquet")


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module")
def flights_table(sf001):
    return pq.read_table(f"{sf001}/flights.parquet")


def _two_waves(job, spark, sf001, flights_table, tmp_path):
    landing, work = tmp_path / "landing", str(tmp_path / "work")
    _land(flights_table, landing, 5, 0, 3)
    job(spark, sf001, work_dir=work, source=str(landing), max_files_per_trigger=1)
    _land(flights_table, landing, 5, 3, 5)
    return job(spark, sf001, work_dir=work, source=str(landing), max_files_per_trigger=2), work


def test_stream_clean_flights_resumes(spark, sf001, flights_table, tmp_path):
    out, work = _two_waves(streams.stream_clean_flights, spark, sf001, flights_table, tmp_path)
    assert _rows(out) == _rows(cleaning.cleaned(spark, sf001))
    rejects = spark.read.parquet(f"{work}/quarantine")
    from flightlab.operators.cleaning import clean_rejects
    from flightlab.sources.tables import read_flights
    assert _rows(rejects) == _rows(clean_rejects(read_flights(spark, sf001)))


def test_stream_year_month_counts_resumes(spark, sf001, flights_table, tmp_path):
    landing, work = tmp_path / "landing", str(tmp_path / "work")
    _land(flights_table, landing, 5, 0, 3)
    first = streams.stream_year_month_counts(spark, sf001, work_dir=work, source=str(landing))
    # After the first wave the published counts describe exactly the rows seen so far.
    from flightlab.operators.aggregates import count_by
    from flightlab.operators.cleaning import clean_flights
    seen = clean_flights(spark.read.parquet(str(landing)))
    assert _rows(first) == _rows(count_by(seen, ["Year", "Month"], sort=False))
    _land(flights_table, landing, 5, 3, 5)
    out = streams.stream_year_month_counts(spark, sf001, work_dir=work, source=str(landing),
                                           max_files_per_trigger=1)
    assert _rows(out) == _rows(reports.year_month_counts(spark, sf001))


def test_stream_delay_rate_by_carrier_resumes(spark, sf001, flights_table, tmp_path):
    out, _ = _two_waves(streams.stream_delay_rate_by_carrier, spark, sf001, flights_table, tmp_path)
    expected = {r[0]: r for r in reports.delay_rate_by_carrier(spark, sf001).collect()}
    got = {r[0]: r for r in out.collect()}
    assert set(got) == set(expected)
    for k, row in got.items():
        assert row[1:3] == expected[k][1:3]
        assert abs(row[3] - expected[k][3]) < 1e-12 and abs(row[4] - expected[k][4]) < 1e-9


def test_stream_cancellations_by_year_resumes(spark, sf001, flights_table, tmp_path):
    out, _ = _two_waves(streams.stream_cancellations_by_year, spark, sf001, flights_table, tmp_path)
    assert _rows(out) == _rows(reports.cancellations_by_year(spark, sf001))


def test_stream_delay_propagation_resumes(spark, sf001, flights_table, tmp_path):
    out, _ = _two_waves(streams.stream_delay_propagation, spark, sf001, flights_table, tmp_path)
    expected = {r[:2]: r for r in reports.delay_propagation(spark, sf001).collect()}
    got = {r[:2]: r for r in out.collect()}
    assert set(got) == set(expected)
    for k, row in got.items():
        assert row[2:6] == expected[k][2:6]
        assert (row[6] is None) == (expected[k][6] is None)
        assert row[6] is None or abs(row[6] - expected[k][6]) < 1e-12


def test_stream_unpack_archives_resumes(spark, sf001, tmp_path):
    table = pq.read_table(f"{sf001}/archives.parquet")
    landing, work = tmp_path / "landing", str(tmp_path / "work")
    _land(table, landing, table.num_rows, 0, 1)
    streams.stream_unpack_archives(spark, sf001, work_dir=work, source=str(landing))
    _land(table, landing, table.num_rows, 1, table.num_rows)
    out = streams.stream_unpack_archives(spark, sf001, work_dir=work, source=str(landing))
    assert _rows(out) == _rows(deliveries.unpack_archives(spark, sf001))
