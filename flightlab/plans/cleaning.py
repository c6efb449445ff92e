"""Cleaning jobs over the flights table.

Each function takes the session and the folder holding the tables and
returns a DataFrame; jobs that must leave an output behind write it under
the session's shared work folder (or ``out_dir``) and return what they
read back from it.  The ``*_SQL`` constants state the same results in
plain SQL over a ``flights`` view, for testing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightlab.operators import cleaning as ops
from flightlab.operators import repair
from flightlab.schema import FLIGHT_NAMES, cleaned_schema
from flightlab.session import new_work_dir
from flightlab.sources.files import read_csv, write_csv, write_table
from flightlab.sources.tables import read_flights

# --- reference SQL -----------------------------------------------------------

_MEASURES_AS_FLOAT = {
    "Distance", "TaxiIn", "TaxiOut", "AirTime", "ActualElapsedTime", "CRSElapsedTime",
}


def _clean_select() -> str:
    cols = []
    for name in FLIGHT_NAMES:
        if name in ("TailNum", "CancellationCode"):
            continue
        if name in ("UniqueCarrier", "Origin", "Dest"):
            cols.append(name)
        elif name in _MEASURES_AS_FLOAT:
            cols.append(f"CAST(coalesce({name}, 0) AS FLOAT) AS {name}")
        else:
            cols.append(f"coalesce({name}, 0) AS {name}")
    cols.append("CAST(CASE WHEN ArrDelay > 0 THEN 1 ELSE 0 END AS FLOAT) AS Delayed")
    return ", ".join(cols)


USABLE_FLIGHT_PREDICATE_SQL = (
    "DepTime < 2400 AND ArrTime < 2400 AND ActualElapsedTime > 0 AND CRSElapsedTime > 0 "
    "AND AirTime > 0 AND ArrDelay IS NOT NULL AND Distance IS NOT NULL"
)

CLEAN_FLIGHTS_SQL = f"SELECT {_clean_select()} FROM flights WHERE {USABLE_FLIGHT_PREDICATE_SQL}"

REJECT_REASON_SQL = """CASE
  WHEN NOT coalesce(DepTime < 2400, false) THEN 'dep_time'
  WHEN NOT coalesce(ArrTime < 2400, false) THEN 'arr_time'
  WHEN NOT coalesce(ActualElapsedTime > 0, false) THEN 'elapsed'
  WHEN NOT coalesce(CRSElapsedTime > 0, false) THEN 'scheduled_elapsed'
  WHEN NOT coalesce(AirTime > 0, false) THEN 'air_time'
  WHEN ArrDelay IS NULL THEN 'arr_delay'
  WHEN Distance IS NULL THEN 'distance'
END"""

CLEAN_REJECTS_SQL = f"SELECT * FROM (SELECT *, {REJECT_REASON_SQL} AS reason FROM flights) WHERE reason IS NOT NULL"

REJECTS_BY_REASON_YEAR_SQL = f"""
WITH r AS (SELECT Year, {REJECT_REASON_SQL} AS reason FROM flights),
g AS (SELECT Year, reason, count(*) AS n FROM r GROUP BY Year, reason)
SELECT Year, reason, n AS rejected, CAST(sum(n) OVER (PARTITION BY Year) AS BIGINT) AS scheduled
FROM g QUALIFY reason IS NOT NULL
"""


def _select_all(cast: dict[str, str] | None = None) -> str:
    cast = cast or {}
    return ", ".join(f"CAST({n} AS {cast[n]}) AS {n}" if n in cast else n for n in FLIGHT_NAMES)


CAST_MEASURES_SQL = f"SELECT {_select_all({m: 'FLOAT' for m in _MEASURES_AS_FLOAT})} FROM flights"
FILTER_CLOCK_TIMES_SQL = "SELECT * FROM flights WHERE DepTime < 2400 AND ArrTime < 2400"
FILTER_POSITIVE_DURATIONS_SQL = (
    "SELECT * FROM flights WHERE ActualElapsedTime > 0 AND CRSElapsedTime > 0 AND AirTime > 0"
)
REQUIRE_MEASURES_SQL = (
    "SELECT * FROM flights WHERE ActualElapsedTime IS NOT NULL AND ArrDelay IS NOT NULL "
    "AND Distance IS NOT NULL AND AirTime IS NOT NULL"
)
DROP_SPARSE_COLUMNS_SQL = "SELECT * EXCLUDE (TailNum, CancellationCode) FROM flights"
FILL_NUMERIC_NULLS_SQL = "SELECT " + ", ".join(
    n if n in ("UniqueCarrier", "TailNum", "Origin", "Dest", "CancellationCode") else f"coalesce({n}, 0) AS {n}"
    for n in FLIGHT_NAMES
) + " FROM flights"
DELAY_LABEL_SQL = "SELECT *, CASE WHEN ArrDelay > 0 THEN 1 ELSE 0 END AS Delayed FROM flights"
SELECT_MODEL_INPUTS_SQL = f"""
SELECT UniqueCarrier, Origin, Dest, Distance, TaxiIn, TaxiOut, AirTime, ActualElapsedTime,
       CRSElapsedTime, Year, Month, DayofMonth, DayOfWeek, Delayed
FROM ({CLEAN_FLIGHTS_SQL})
"""
CLEAN_CSV_ROUNDTRIP_SQL = "SELECT " + ", ".join(
    f"CAST({n} AS DOUBLE) AS {n}" if n in _MEASURES_AS_FLOAT | {"Delayed"} else n
    for n in [c for c in FLIGHT_NAMES if c not in ("TailNum", "CancellationCode")] + ["Delayed"]
) + f" FROM ({CLEAN_FLIGHTS_SQL})"


# --- jobs --------------------------------------------------------------------

def cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned flights, computed from the raw table (no output written)."""
    return ops.clean_flights(read_flights(spark, tables_dir))


def clean_flights(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the flights and export them as CSV with a header; returns the exported rows.

    The export refuses an existing folder.  The returned DataFrame reads the
    written files with the cleaned schema, so later actions do not re-run
    the cleaning.
    """
    out_dir = out_dir or new_work_dir(spark, "clean-flights")
    write_csv(cleaned(spark, tables_dir), out_dir)
    return read_csv(spark, out_dir, schema=cleaned_schema())


def clean_rejects(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine the rows cleaning drops, each with the first rule it fails."""
    out_dir = out_dir or new_work_dir(spark, "quarantine")
    write_table(ops.clean_rejects(read_flights(spark, tables_dir)), out_dir)
    return spark.read.parquet(out_dir)


def rejects_by_reason_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected rows per (Year, reason) beside all rows of the year, in one aggregation."""
    raw = read_flights(spark, tables_dir).select("Year", ops.reject_reason().alias("reason"))
    counts = raw.groupBy("Year", "reason").agg(F.count(F.lit(1)).alias("rejected"))
    year_total = F.sum("rejected").over(Window.partitionBy("Year"))
    return (counts.withColumn("scheduled", year_total)
            .filter(F.col("reason").isNotNull())
            .select("Year", "reason", "rejected", "scheduled"))


def cast_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six measures as 32-bit floats; rows and other columns unchanged."""
    return ops.cast_columns(read_flights(spark, tables_dir))


def filter_clock_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights whose departure and arrival clock times are both below 2400."""
    return ops.filter_clock_times(read_flights(spark, tables_dir))


def filter_positive_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights whose actual, scheduled and air times are all positive."""
    return ops.filter_positive(read_flights(spark, tables_dir))


def require_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights with elapsed time, arrival delay, distance and air time all present."""
    return ops.require_not_null(read_flights(spark, tables_dir))


def drop_sparse_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights without the mostly empty TailNum and CancellationCode columns."""
    return ops.drop_columns(read_flights(spark, tables_dir))


def fill_numeric_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights with every numeric null replaced by 0; text untouched."""
    return ops.fill_numeric_nulls(read_flights(spark, tables_dir))


def delay_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights with the 0/1 Delayed label (arrival delay above 0)."""
    return ops.threshold_label(read_flights(spark, tables_dir))


def select_model_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned flights narrowed to the thirteen delay-model inputs and the label."""
    return ops.select_columns(cleaned(spark, tables_dir))


def clean_csv_roundtrip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export cleaned flights as CSV, then read the folder back inferring the types."""
    out_dir = out_dir or new_work_dir(spark, "clean-csv")
    write_csv(cleaned(spark, tables_dir), out_dir)
    back = read_csv(spark, out_dir)
    if back.take(1):
        return back
    # Without a row there is nothing to infer a type from.
    kinds = ((f.name, f.dataType.simpleString().replace("float", "double")) for f in cleaned_schema())
    return spark.createDataFrame([], ", ".join(f"{name} {kind}" for name, kind in kinds))


def repair_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All flights with their missing measures filled where other values or the route give them, so that cleaning drops fewer."""
    return repair.repair_flights(read_flights(spark, tables_dir))
