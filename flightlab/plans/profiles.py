"""Profiling jobs over the raw flights table: statistics, missing values, ranges, repeats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightlab.operators import profiling as prof
from flightlab.schema import FLIGHT_NAMES, HHMM_COLUMNS, INT_COLUMNS, STRING_COLUMNS
from flightlab.sources.tables import read_flights

_INTS = ", ".join(INT_COLUMNS)
_STRS = ", ".join(STRING_COLUMNS)
_ALL_AS_TEXT = ", ".join(f"CAST({c} AS VARCHAR) AS {c}" for c in FLIGHT_NAMES)

DESCRIBE_NUMERIC_SQL = f"""
WITH s AS (SELECT {", ".join(f"{c}::DOUBLE AS {c}" for c in INT_COLUMNS)} FROM flights),
l AS (FROM s UNPIVOT INCLUDE NULLS (v FOR "column" IN ({_INTS})))
SELECT "column", count(v) AS count, avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75,
       max(v) AS max
FROM l GROUP BY "column" """
DESCRIBE_CATEGORICAL_SQL = f"""
WITH s AS (SELECT {_STRS} FROM flights),
l AS (FROM s UNPIVOT INCLUDE NULLS (v FOR "column" IN ({_STRS}))),
g AS (SELECT "column", v, count(*) AS cnt FROM l GROUP BY "column", v)
SELECT "column", coalesce(sum(cnt) FILTER (WHERE v IS NOT NULL), 0)::BIGINT AS count,
       count(v) AS "distinct",
       arg_min(v, (-cnt, v)) FILTER (WHERE v IS NOT NULL) AS top,
       max(cnt) FILTER (WHERE v IS NOT NULL) AS freq
FROM g GROUP BY "column" """
NULL_COUNTS_SQL = f"""
WITH s AS (SELECT {_ALL_AS_TEXT} FROM flights),
l AS (FROM s UNPIVOT INCLUDE NULLS (v FOR "column" IN ({", ".join(FLIGHT_NAMES)})))
SELECT "column", count(*) FILTER (WHERE v IS NULL) AS nulls FROM l GROUP BY "column" """
TOTAL_NULLS_SQL = f"SELECT CAST(sum(nulls) AS BIGINT) AS nulls FROM ({NULL_COUNTS_SQL})"
MISSING_BY_YEAR_SQL = f"""
WITH s AS (SELECT Year AS y, {_ALL_AS_TEXT} FROM flights),
l AS (FROM s UNPIVOT INCLUDE NULLS (v FOR "column" IN ({", ".join(FLIGHT_NAMES)})))
SELECT y AS Year, "column", count(*) AS rows, count(*) FILTER (WHERE v IS NULL) AS nulls
FROM l GROUP BY y, "column" """
PERIOD_COVERAGE_SQL = """
WITH p AS (SELECT Year, Month FROM flights WHERE Year IS NOT NULL AND Month IS NOT NULL),
lo AS (SELECT Year, min(Month) AS Month FROM p WHERE Year = (SELECT min(Year) FROM p) GROUP BY Year),
hi AS (SELECT Year, max(Month) AS Month FROM p WHERE Year = (SELECT max(Year) FROM p) GROUP BY Year)
SELECT lo.Year AS first_year, lo.Month AS first_month, hi.Year AS last_year, hi.Month AS last_month
FROM (SELECT 1 AS k) one LEFT JOIN lo ON true LEFT JOIN hi ON true"""
RANGE_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", min({c}) AS min, max({c}) AS max, "
    f"count(*) FILTER (WHERE {c} < 0 OR {c} > 2359) AS violations, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS nulls FROM flights"
    for c in HHMM_COLUMNS
)
DUPLICATE_ROWS_SQL = f"""
SELECT {", ".join(FLIGHT_NAMES)}, count(*) AS copies FROM flights GROUP BY ALL HAVING count(*) >= 2"""


def describe_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """count, mean, sample stddev, min, exact interpolated quartiles and max per integer column."""
    return prof.describe_numeric(read_flights(spark, tables_dir), INT_COLUMNS, exact=True)


def describe_numeric_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As describe_numeric, with quartiles from mergeable sketches (rank error <= n/10000)."""
    return prof.describe_numeric(read_flights(spark, tables_dir), INT_COLUMNS, exact=False)


def describe_categorical(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-null count, distinct values, top value and its count per text column."""
    return prof.describe_categorical(read_flights(spark, tables_dir), STRING_COLUMNS)


def null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values per flights column."""
    return prof.null_counts(read_flights(spark, tables_dir))


def total_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing cells in the whole flights table."""
    return prof.total_nulls(read_flights(spark, tables_dir))


def missing_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values per column for each year, beside the year's rows."""
    return prof.missing_by_group(read_flights(spark, tables_dir), "Year")


def period_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest and latest (year, month) present."""
    return prof.period_coverage(read_flights(spark, tables_dir))


def range_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clock times outside 0..2359 in the four hhmm columns."""
    return prof.range_violations(read_flights(spark, tables_dir), {c: (0, 2359) for c in HHMM_COLUMNS})


def duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flight rows present more than once, with their number of copies."""
    return prof.duplicate_rows(read_flights(spark, tables_dir))


TAIL_NUMBER_QUALITY_SQL = """
SELECT UniqueCarrier, Year, count(*) AS rows, count(*) FILTER (WHERE TailNum IS NULL) AS missing,
       count(*) FILTER (WHERE regexp_matches(TailNum, '^0+$') OR starts_with(upper(trim(TailNum)), 'UNKNOW'))
         AS placeholder,
       count(*) FILTER (WHERE TailNum <> upper(TailNum)) AS lower_case,
       count(*) FILTER (WHERE contains(TailNum, ' ')) AS with_spaces,
       count(*) FILTER (WHERE length(TailNum) > 10) AS over_long
FROM flights GROUP BY UniqueCarrier, Year"""


def tail_number_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aircraft registration quality per carrier and year, over the raw records."""
    return prof.tail_number_quality(read_flights(spark, tables_dir), ["UniqueCarrier", "Year"])
