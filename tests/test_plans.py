"""Physical-plan properties the jobs rely on at scale: filters and column pruning reach the
Parquet scan, aggregations combine on the map side, and no job pairs rows by a cartesian
product or a nested-loop join."""

from __future__ import annotations

import contextlib
import io

import pytest

from flightlab.operators import profiling as prof
from flightlab.plans import evaluation, profiles, reports
from flightlab.sources.tables import read_flights


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_cleaning_filter_is_pushed_and_columns_pruned(spark, sf001):
    plan = _plan(reports.valid_flights_per_year(spark, sf001))
    assert "LessThan(DepTime,2400)" in plan and "GreaterThan(AirTime,0)" in plan
    scan = plan[plan.index("ReadSchema"):].splitlines()[0]
    assert "Year" in scan and "TailNum" not in scan and "Origin" not in scan
    assert "partial_count" in plan


REPORTS = [reports.delay_rate_by_carrier, reports.route_traffic, reports.top_origins,
           reports.carrier_summary_named, reports.airport_traffic_named, reports.code_reference_check,
           reports.busiest_routes_by_year, reports.route_delay_outliers, profiles.describe_numeric,
           profiles.describe_categorical, profiles.duplicate_rows, evaluation.roc_curve, evaluation.area_under_roc,
           reports.aircraft_utilisation, reports.delay_propagation, reports.carrier_share_by_year,
           reports.cancellations_by_origin, reports.schedule_padding_by_route, reports.aircraft_rotations,
           reports.delay_recovery_by_distance]


@pytest.mark.parametrize("job", REPORTS, ids=[j.__name__ for j in REPORTS])
def test_no_pairing_of_rows(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "partial_" in plan


def test_reference_lists_join_after_aggregation(spark, sf001):
    plan = _plan(reports.carrier_summary_named(spark, sf001))
    # The flights side is aggregated (partial and final) before it meets the carrier list.
    join = plan.index("Join")
    assert plan.count("HashAggregate") >= 2 and plan.index("HashAggregate") > join


def test_duplicates_group_only_candidate_rows(spark, odd):
    raw = read_flights(spark, odd)
    fast = prof.duplicate_rows(raw)
    plan = _plan(fast)
    assert "LeftSemi" in plan and "BroadcastExchange" in plan
    full = raw.groupBy(*raw.columns).count().where("count > 1")
    assert sorted(map(tuple, fast.collect()), key=str) == sorted(map(tuple, full.collect()), key=str)
    assert fast.count() > 0
