"""Fleet and network reports (utilisation, delay propagation, rotations, cancellations, delay
recovery) and ordered predecessors on hand-made rows, checked against plain Python."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from flightlab.functions.columns import hour_of_hhmm
from flightlab.operators import aggregates as agg
from flightlab.operators import cleaning
from flightlab.operators import profiling as prof
from flightlab.operators.sequences import ROTATION_DAY, ROTATION_ORDER, previous_row, rotation_summary
from flightlab.plans import reports
from flightlab.schema import CAUSES, FLIGHT_NAMES, FLIGHT_SCHEMA
from tests.conftest import assert_matches_sql

# A made-up usable flight; each row below changes a few fields.
BASE = dict(Year=2005, Month=6, DayofMonth=1, DayOfWeek=3, DepTime=905, CRSDepTime=900, ArrTime=1102,
            CRSArrTime=1100, UniqueCarrier="AA", FlightNum=1, TailNum="N100AA", ActualElapsedTime=120,
            CRSElapsedTime=120, AirTime=95, ArrDelay=2, DepDelay=5, Origin="AAA", Dest="BBB", Distance=700,
            TaxiIn=5, TaxiOut=20, Cancelled=0, CancellationCode=None, Diverted=0, CarrierDelay=0,
            WeatherDelay=0, NASDelay=0, SecurityDelay=0, LateAircraftDelay=0)

ROWS = [
    {}, {},                                             # a repeated row counts twice
    dict(Month=7, AirTime=61, Distance=450),
    dict(TailNum="N200BB", UniqueCarrier="BB"),
    dict(TailNum=None), dict(TailNum="0"), dict(TailNum="000000"), dict(TailNum="UNKNOW"),
    dict(TailNum=" unknown "), dict(TailNum="n100aa"), dict(TailNum="N1 00"), dict(TailNum="N1234567890"),
    dict(TailNum="N123456789"),                         # exactly ten characters is fine
    dict(TailNum="N0"),                                 # zeros after a letter are not a placeholder
    dict(AirTime=None), dict(DepTime=2400),             # rows cleaning drops
    dict(CRSDepTime=1855, LateAircraftDelay=30, NASDelay=10),
    dict(CRSDepTime=1810, LateAircraftDelay=15, CarrierDelay=15),
    dict(CRSDepTime=1830, CarrierDelay=None, WeatherDelay=None, NASDelay=None, SecurityDelay=None,
         LateAircraftDelay=None),
    dict(CRSDepTime=0, Origin="CCC", WeatherDelay=12),
    dict(CRSDepTime=2359, Origin=None),
]


def _frame(spark):
    rows = [tuple({**BASE, **c}[n] for n in FLIGHT_NAMES) for c in ROWS]
    return spark.createDataFrame(rows, FLIGHT_SCHEMA)


def _usable(row) -> bool:
    def pos(v):
        return v is not None and v > 0
    return (row["DepTime"] is not None and row["DepTime"] < 2400 and row["ArrTime"] is not None
            and row["ArrTime"] < 2400 and pos(row["ActualElapsedTime"]) and pos(row["CRSElapsedTime"])
            and pos(row["AirTime"]) and row["ArrDelay"] is not None and row["Distance"] is not None)


def _valid_tail(tail) -> bool:
    if tail is None:
        return False
    placeholder = set(tail) == {"0"} or tail.strip().upper().startswith("UNKNOW")
    return not placeholder and tail == tail.upper() and " " not in tail and len(tail) <= 10


def test_valid_registration(spark):
    df = spark.createDataFrame([(t,) for t in ["N100AA", None, "0", "000", "UNKNOW", " Unknown", "n1",
                                               "N 1", "N1234567890", "N123456789", "N0"]], "TailNum string")
    got = {r["TailNum"]: r["ok"] for r in df.select("TailNum", prof.valid_registration(F.col("TailNum")).alias("ok"))
           .collect()}
    assert got == {t: _valid_tail(t) for t in got}


def test_utilisation_matches_brute_force(spark):
    raw = _frame(spark)
    kept = cleaning.usable(raw).filter(prof.valid_registration(F.col("TailNum")))
    got = {(r["TailNum"], r["Year"], r["Month"]): (r["flights"], r["airborne_hours"], r["miles"])
           for r in agg.utilisation_by(kept, ["TailNum", "Year", "Month"]).collect()}
    want = defaultdict(lambda: [0, 0, 0])
    for change in ROWS:
        row = {**BASE, **change}
        if _usable(row) and _valid_tail(row["TailNum"]):
            cell = want[(row["TailNum"], row["Year"], row["Month"])]
            cell[0] += 1
            cell[1] += row["AirTime"]
            cell[2] += row["Distance"]
    assert set(got) == set(want)
    for key, (flights, minutes, miles) in want.items():
        assert got[key][0] == flights and abs(got[key][1] - minutes / 60.0) < 1e-9 and got[key][2] == miles


def test_late_aircraft_share_matches_brute_force(spark):
    clean = cleaning.clean_flights(_frame(spark))
    out = agg.late_aircraft_share_by(clean, ["Origin", hour_of_hhmm("CRSDepTime").alias("hour")]).collect()
    got = {(r["Origin"], r["hour"]): r for r in out}
    want = defaultdict(lambda: [0, 0, 0, 0])
    for change in ROWS:
        row = {**BASE, **change}
        if not _usable(row):
            continue
        causes = [row[c] or 0 for c in CAUSES]
        cell = want[(row["Origin"], row["CRSDepTime"] // 100)]
        cell[0] += 1
        cell[1] += max(causes) > 0
        cell[2] += sum(causes)
        cell[3] += row["LateAircraftDelay"] or 0
    assert set(got) == set(want)
    for key, (flights, with_cause, minutes, late) in want.items():
        r = got[key]
        assert (r["flights"], r["with_cause"], r["cause_minutes"], r["late_aircraft_minutes"]) == \
            (flights, with_cause, minutes, late)
        assert r["late_aircraft_share"] == (late / minutes if minutes else None)
    assert got[("AAA", 18)]["late_aircraft_share"] == 45 / 70


def _order_key(values):
    return tuple((v is not None, v) for v in values)


def test_previous_row_across_partitions(spark):
    # A made-up skewed table: one key holds most rows, with ties and null order values.
    rows = [("hot", i // 3, i % 7 if i % 5 else None, f"c{i}") for i in range(3000)]
    rows += [(f"k{j}", j, 1, f"d{j}") for j in range(40)] + [("hot", 5, 2, "dup")] * 3
    df = spark.createDataFrame(rows, "k string, v int, w int, tag string")
    saved = {k: spark.conf.get(k) for k in ["spark.sql.shuffle.partitions",
                                            "spark.sql.adaptive.coalescePartitions.enabled"]}
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = previous_row(df, ["k", "v", "w", "tag"], ["k", "tag"]).collect()
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    ordered = sorted(rows, key=_order_key)
    want = {}
    for i, r in enumerate(ordered):
        prev = ordered[i - 1] if i else (None, None, None, None)
        want.setdefault(r, []).append((prev[0], prev[3]))
    have = {}
    for r in got:
        have.setdefault((r["k"], r["v"], r["w"], r["tag"]), []).append((r["prev_k"], r["prev_tag"]))
    assert len(got) == len(rows)
    assert {k: sorted(v, key=_order_key) for k, v in have.items()} == \
        {k: sorted(v, key=_order_key) for k, v in want.items()}


# A made-up day of two aircraft; the order is deliberately shuffled.
DAY = dict(Year=2006, Month=2, DayofMonth=9)
ROTATION_ROWS = [
    dict(TailNum="N1", Origin="AAA", Dest="BBB", DepTime=800, ArrTime=1000, ArrDelay=20, DepDelay=0),
    dict(TailNum="N1", Origin="CCC", Dest="DDD", DepTime=1300, ArrTime=1430, ArrDelay=-5, DepDelay=3),
    dict(TailNum="N1", Origin="BBB", Dest="CCC", DepTime=1045, ArrTime=1210, ArrDelay=12, DepDelay=10),
    dict(TailNum="N1", Origin="EEE", Dest="AAA", DepTime=1500, ArrTime=1650, ArrDelay=0, DepDelay=None),
    dict(TailNum="N1", Origin="AAA", Dest="AAA", DepTime=1700, ArrTime=1750, ArrDelay=5, DepDelay=4),
    dict(TailNum="N1", Origin="AAA", Dest="AAA", DepTime=1700, ArrTime=1750, ArrDelay=5, DepDelay=4),
    dict(TailNum="N1", Origin="AAA", Dest="BBB", DepTime=2330, ArrTime=40, ArrDelay=1, DepDelay=1),
    dict(TailNum="N2", Origin="BBB", Dest="CCC", DepTime=1100, ArrTime=1300, ArrDelay=30, DepDelay=2),
    dict(TailNum="N2", Origin="CCC", Dest=None, DepTime=1400, ArrTime=1500, ArrDelay=2, DepDelay=9),
    dict(TailNum="N2", Origin=None, Dest="CCC", DepTime=1600, ArrTime=1700, ArrDelay=2, DepDelay=9),
    dict(TailNum="N1", Origin="BBB", Dest="CCC", DepTime=1045, ArrTime=1210, ArrDelay=12, DepDelay=10,
         DayofMonth=10),
]


def _minutes(hhmm):
    return hhmm - 40 * (hhmm // 100)


def test_rotation_summary_matches_brute_force(spark):
    rows = [{**BASE, **DAY, **r} for r in ROTATION_ROWS]
    df = spark.createDataFrame([tuple(r[n] for n in FLIGHT_NAMES) for r in rows], FLIGHT_SCHEMA)
    got = {r["Origin"]: r.asDict() for r in rotation_summary(df).collect()}

    days = defaultdict(list)
    for r in rows:
        days[tuple(r[k] for k in ROTATION_DAY)].append(r)
    want = defaultdict(lambda: dict(flights=0, turns=0, connected_turns=0, broken_turns=0, ground=[],
                                    late_inbound_turns=0, propagated_turns=0))
    for flights in days.values():
        flights.sort(key=lambda r: _order_key([r[c] for c in ROTATION_ORDER]))
        for i, r in enumerate(flights):
            cell = want[r["Origin"]]
            cell["flights"] += 1
            if i == 0:
                continue
            prev = flights[i - 1]
            cell["turns"] += 1
            if prev["Dest"] is None or prev["Dest"] != r["Origin"]:
                cell["broken_turns"] += 1
                continue
            cell["connected_turns"] += 1
            gap = _minutes(r["DepTime"]) - _minutes(prev["ArrTime"])
            if gap >= 0:
                cell["ground"].append(gap)
            if prev["ArrDelay"] > 0:
                cell["late_inbound_turns"] += 1
                cell["propagated_turns"] += bool(r["DepDelay"] and r["DepDelay"] > 0)
    assert set(got) == set(want)
    for origin, w in want.items():
        g = got[origin]
        for k in ["flights", "turns", "connected_turns", "broken_turns", "late_inbound_turns", "propagated_turns"]:
            assert g[k] == w[k], (origin, k)
        assert g["mean_ground_minutes"] == (sum(w["ground"]) / len(w["ground"]) if w["ground"] else None)
        rate_ = w["propagated_turns"] / w["late_inbound_turns"] if w["late_inbound_turns"] else None
        assert g["propagation_rate"] == rate_
    assert got["BBB"]["connected_turns"] == 1 and got["BBB"]["mean_ground_minutes"] == 45
    assert got["BBB"]["propagated_turns"] == 1


@pytest.mark.parametrize("partitions", [3, 37])
def test_rotations_do_not_depend_on_partitioning(spark, odd, partitions):
    saved = {k: spark.conf.get(k) for k in ["spark.sql.shuffle.partitions",
                                            "spark.sql.adaptive.coalescePartitions.enabled"]}
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        df = reports.aircraft_rotations(spark, odd)
        rows = df.collect()
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    assert_matches_sql(spark.createDataFrame(rows, df.schema), odd, reports.AIRCRAFT_ROTATIONS_SQL)


def test_rotations_of_no_flights(spark):
    empty = spark.createDataFrame([], FLIGHT_SCHEMA)
    assert rotation_summary(empty).collect() == []
    assert previous_row(spark.createDataFrame([], "k string, v int"), ["k", "v"], ["v"]).collect() == []


def test_cancellations_and_recovery_match_brute_force(spark):
    # Made-up rows: a cancelled flight, a diverted one, a missing departure delay, a late departure
    # that arrived early, and a null origin.
    changes = [dict(Cancelled=1, CancellationCode="B", DepTime=None, ArrTime=None), dict(Diverted=1),
               dict(DepDelay=None), dict(DepDelay=25, ArrDelay=-4, Distance=1260), dict(Origin=None),
               dict(DepDelay=-3, ArrDelay=7, Distance=249), dict(DepDelay=40, ArrDelay=40, Distance=250)]
    rows = [{**BASE, **c} for c in changes]
    raw = spark.createDataFrame([tuple(r[n] for n in FLIGHT_NAMES) for r in rows], FLIGHT_SCHEMA)

    got = {r["Origin"]: r for r in agg.cancellation_rates_by(raw, ["Origin", "Year"]).collect()}
    by_origin = defaultdict(list)
    for r in rows:
        by_origin[r["Origin"]].append(r)
    assert set(got) == set(by_origin)
    for origin, group in by_origin.items():
        n = len(group)
        cancelled = sum(r["Cancelled"] == 1 for r in group)
        diverted = sum(r["Diverted"] == 1 for r in group)
        g = got[origin]
        assert (g["scheduled"], g["cancelled"], g["diverted"]) == (n, cancelled, diverted)
        assert g["cancel_rate"] == cancelled / n and g["divert_rate"] == diverted / n

    band = (F.floor(F.col("Distance").cast("double") / 250) * 250).cast("int").alias("distance_band")
    clean = cleaning.clean_flights(raw)
    got = {r["distance_band"]: r for r in agg.delay_recovery_by(clean, [band]).collect()}
    bands = defaultdict(list)
    for r in rows:
        if _usable(r):
            bands[r["Distance"] // 250 * 250].append((r["DepDelay"] or 0, r["ArrDelay"]))
    assert set(got) == set(bands)
    for b, delays in bands.items():
        g = got[b]
        n = len(delays)
        assert g["flights"] == n
        assert abs(g["mean_dep_delay"] - sum(d for d, _ in delays) / n) < 1e-9
        assert abs(g["mean_recovered_minutes"] - sum(d - a for d, a in delays) / n) < 1e-9
        assert g["late_departures"] == sum(d > 0 for d, _ in delays)
        assert g["recovered_departures"] == sum(d > 0 and a <= 0 for d, a in delays)
