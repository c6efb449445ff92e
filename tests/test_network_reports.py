"""Missed connections and airport ranks against plain computations.  Flights are made up for these tests."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np

from flightlab.operators.connections import missed_connections
from flightlab.operators.network import pagerank
from flightlab.plans import reports
from tests.conftest import assert_matches_sql

SCHEMA = ("Year int, Month int, DayofMonth int, CRSDepTime int, CRSArrTime int, CRSElapsedTime int, UniqueCarrier string, Origin string, "
          "Dest string, ArrDelay int, DepDelay int, Cancelled int, Diverted int, FlightNum int")


def plain_connections(rows):
    flights = []
    for y, m, d, dep, arr, minutes, carrier, origin, dest, late_in, late_out, cancelled, diverted, _ in set(rows):
        try:
            day = dt.datetime(y, m, d)
        except ValueError:
            continue
        if None in (origin, dest, minutes):
            continue
        leaves = day + dt.timedelta(hours=dep // 100, minutes=dep % 100)
        due = leaves + dt.timedelta(minutes=minutes)
        lands = min((day + dt.timedelta(days=n, hours=arr // 100, minutes=arr % 100) for n in range(-3, 4)), key=lambda t: (abs(t - due), t))
        flights.append((carrier, origin, dest, leaves, lands, late_in or 0, late_out or 0, cancelled, diverted))
    found = {}
    for i, a in enumerate(flights):
        for j, b in enumerate(flights):
            gap = (b[3] - a[4]).total_seconds() / 60
            if i != j and a[0] == b[0] and a[2] == b[1] and 30 <= gap <= 180:
                n = found.setdefault((a[2], a[0]), [0, 0, 0])
                off = a[7] or a[8] or b[7]
                n[0] += 1
                n[1] += bool(off)
                n[2] += not off and gap - a[5] + b[6] < 30
    return {k: tuple(v) for k, v in found.items()}


def test_connections_equal_a_search_over_all_pairs(spark):
    draw = random.Random(4)
    clock = lambda: draw.choice([0, 15, 500, 530, 559, 600, 800, 1130, 2230, 2300, 2345, 2359])
    rows = [(2004, draw.choice([2, 2, 2, 13]), draw.choice([28, 29, 30]), clock(), clock(), draw.choice([30, 45, 90, 700, 720, None, -60]),
             draw.choice("XY"), draw.choice(["HUB", "HUB", "A", None]), draw.choice(["HUB", "HUB", "B"]), draw.choice([None, 0, 30, 151]),
             draw.choice([None, 0, 60]), draw.choice([0, 0, 0, 1]), draw.choice([0, 0, 0, 1]), i) for i in range(500)]
    # Gaps of exactly 30 and 180 minutes, one over midnight, and their neighbours.
    rows += [(2005, 1, 1, 2200, 2345, 105, "Z", "A", "M", 0, 0, 0, 0, 1)] + [
        (2005, 1, 2, hhmm, 900, 60, "Z", "M", "A", 0, 0, 0, 0, 2) for hhmm in (14, 15, 245, 246)]
    got = missed_connections(spark.createDataFrame(rows + rows[:50], SCHEMA))
    expected = plain_connections(rows)
    assert {(r.airport, r.UniqueCarrier): (r.connections, r.cancelled, r.missed) for r in got.collect()} == expected
    assert expected["M", "Z"] == (2, 0, 0)


def test_flights_back_before_they_left(spark):
    """Five equal trips around one airport connect to each other, not to themselves; flights without a carrier never do."""
    trip = lambda i, left_late=None, cancelled=0, carrier="X": (2005, 1, 1, 1200, 1100, -60, carrier, "HUB", "HUB", None, left_late, cancelled, 0, i)
    rows = [trip(1), trip(2), trip(2), trip(3), trip(4, left_late=-40), trip(5, cancelled=None), trip(6, carrier=None), trip(7, carrier=None),
            trip(8, carrier="ALONE")]
    got = missed_connections(spark.createDataFrame(rows, SCHEMA))
    assert [tuple(r) for r in got.collect()] == [("HUB", "X", 20, 0, 3)]
    # The flights are read once as arrivals and once as departures.
    assert got._jdf.queryExecution().optimizedPlan().toString().count(" parquet") == 2


def test_connections_match_sql(spark, sf001, odd):
    for tables in (sf001, odd):
        assert_matches_sql(reports.missed_connections(spark, tables), tables, reports.MISSED_CONNECTIONS_SQL)


def solved(links, damping=0.85):
    names = sorted({n for a, b, _ in links for n in (a, b)})
    n, at = len(names), {name: i for i, name in enumerate(names)}
    moves = np.zeros((n, n))
    for a, b, w in links:
        moves[at[b], at[a]] += w
    total = moves.sum(axis=0)
    moves = np.where(total > 0, moves / np.where(total > 0, total, 1), 1 / n)
    return dict(zip(names, np.linalg.solve(np.eye(n) - damping * moves, np.full(n, (1 - damping) / n))))


def test_ranks_solve_the_equations(spark):
    links = [("A", "B", 3), ("B", "A", 1), ("B", "C", 5), ("C", "D", 2), ("A", "A", 4), ("E", "A", 1), ("F", "D", 1), ("F", "E", 9)]
    for scale in (1, 7):
        rows = spark.createDataFrame([(a, b, w * scale) for a, b, w in links], "a string, b string, w long")
        got = {r.node: r["rank"] for r in pagerank(rows, "a", "b", "w").collect()}
        assert got.keys() == solved(links).keys() and abs(sum(got.values()) - 1) < 1e-9
        assert all(abs(got[k] / v - 1) < 1e-6 for k, v in solved(links).items())
    assert pagerank(rows.limit(0), "a", "b", "w").count() == 0


def test_airports_rank_like_a_direct_solution(spark, sf0001):
    from flightlab.plans.cleaning import cleaned

    links = [tuple(r) for r in cleaned(spark, sf0001).where("Origin is not null and Dest is not null").groupBy("Origin", "Dest").count().collect()]
    got = {r.airport: r["rank"] for r in reports.airport_pagerank(spark, sf0001).collect()}
    assert got.keys() == solved(links).keys() and all(abs(got[k] / v - 1) < 1e-6 for k, v in solved(links).items())
