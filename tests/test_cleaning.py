"""Cleaning rules on hand-made boundary rows, and the CSV export's refusal of an existing folder."""

from __future__ import annotations

import pytest

from flightlab.operators import cleaning
from flightlab.plans import cleaning as jobs
from flightlab.schema import FLIGHT_NAMES, FLIGHT_SCHEMA

# A made-up valid flight; each case below changes one field.
BASE = dict(Year=2001, Month=3, DayofMonth=4, DayOfWeek=7, DepTime=900, CRSDepTime=855, ArrTime=1100,
            CRSArrTime=1050, UniqueCarrier="AA", FlightNum=12, TailNum="N1", ActualElapsedTime=120,
            CRSElapsedTime=115, AirTime=100, ArrDelay=5, DepDelay=5, Origin="AAA", Dest="BBB", Distance=600,
            TaxiIn=5, TaxiOut=15, Cancelled=0, CancellationCode=None, Diverted=0, CarrierDelay=None,
            WeatherDelay=None, NASDelay=None, SecurityDelay=None, LateAircraftDelay=None)

KEPT = [dict(DepTime=2359), dict(DepTime=0), dict(DepTime=-1), dict(DepTime=1275), dict(ArrTime=2359),
        dict(ArrTime=0), dict(ArrTime=1275), dict(Distance=0), dict(TaxiIn=None), dict(DepDelay=None),
        dict(CarrierDelay=None), dict(TaxiIn=-1), dict(Origin=None), dict(ArrDelay=-3), dict(ArrDelay=0),
        dict(AirTime=500)]
DROPPED = [(dict(DepTime=2400), "dep_time"), (dict(DepTime=2515), "dep_time"), (dict(DepTime=None), "dep_time"),
           (dict(ArrTime=2400), "arr_time"), (dict(ArrTime=None), "arr_time"),
           (dict(ActualElapsedTime=0), "elapsed"), (dict(ActualElapsedTime=None), "elapsed"),
           (dict(CRSElapsedTime=-5), "scheduled_elapsed"), (dict(AirTime=0), "air_time"),
           (dict(AirTime=None), "air_time"), (dict(ArrDelay=None), "arr_delay"), (dict(Distance=None), "distance"),
           (dict(DepTime=2400, AirTime=None), "dep_time")]


def _frame(spark, changes):
    rows = [tuple({**BASE, **c}[n] for n in FLIGHT_NAMES) for c in changes]
    return spark.createDataFrame(rows, FLIGHT_SCHEMA)


def test_boundary_rows_kept(spark):
    out = cleaning.clean_flights(_frame(spark, KEPT)).collect()
    assert len(out) == len(KEPT)
    for row, change in zip(sorted(out, key=lambda r: str(r)), sorted(KEPT, key=str)):
        assert all(v is not None for k, v in row.asDict().items() if k not in ("UniqueCarrier", "Origin", "Dest"))
    by_delay = {r["ArrDelay"]: r["Delayed"] for r in out}
    assert by_delay[-3] == 0.0 and by_delay[0] == 0.0 and by_delay[5] == 1.0
    assert any(r["Origin"] is None for r in out)
    assert {r["TaxiIn"] for r in out} >= {0.0, -1.0}


def test_boundary_rows_dropped_with_first_reason(spark):
    frame = _frame(spark, [c for c, _ in DROPPED])
    assert cleaning.clean_flights(frame).count() == 0
    reasons = sorted(r["reason"] for r in cleaning.clean_rejects(frame).collect())
    assert reasons == sorted(reason for _, reason in DROPPED)


def test_clean_types_and_order(spark):
    out = cleaning.clean_flights(_frame(spark, KEPT[:1]))
    types = dict(out.dtypes)
    assert out.columns[-1] == "Delayed" and "TailNum" not in types and "CancellationCode" not in types
    assert {types[c] for c in ["Distance", "TaxiIn", "TaxiOut", "AirTime", "ActualElapsedTime", "CRSElapsedTime",
                               "Delayed"]} == {"float"}


def test_fill_is_idempotent(spark, odd):
    once = jobs.fill_numeric_nulls(spark, odd)
    assert cleaning.fill_numeric_nulls(once).exceptAll(once).count() == 0


def test_csv_export_refuses_existing_folder(spark, sf0001, tmp_path):
    target = str(tmp_path / "out")
    first = jobs.clean_flights(spark, sf0001, out_dir=target)
    assert first.count() == jobs.cleaned(spark, sf0001).count()
    with pytest.raises(Exception):
        jobs.clean_flights(spark, sf0001, out_dir=target)
    assert jobs.clean_flights(spark, sf0001, out_dir=str(tmp_path / "other")).count() == first.count()
    back = jobs.clean_csv_roundtrip(spark, sf0001, out_dir=str(tmp_path / "roundtrip"))
    assert dict(back.dtypes)["Distance"] == "double" and dict(back.dtypes)["Year"] == "int"
    with pytest.raises(Exception):
        jobs.clean_csv_roundtrip(spark, sf0001, out_dir=str(tmp_path / "roundtrip"))
