"""Row filters, casts and fills that turn raw flight records into model-ready rows.

Every operator here is a narrow transformation (no shuffle).  The filters
are plain comparisons on the raw integer columns, so Catalyst merges them
into one predicate and pushes it into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightlab.functions.columns import all_true, passes
from flightlab.schema import (
    CLEAN_NAMES,
    CLOCK_TIMES,
    DELAY_INPUTS,
    DURATIONS,
    FLOAT_MEASURES,
    REQUIRED_MEASURES,
    SPARSE_COLUMNS,
)

from flightlab.functions.columns import all_true, passes

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def cast_columns(df: DataFrame, cols: list[str] | None = None, dtype: str = "float") -> DataFrame:
    """Cast columns in place; text that does not parse becomes null."""
    cols = FLOAT_MEASURES if cols is None else cols
    return df.withColumns({c: F.col(c).try_cast(dtype) for c in cols})


def filter_clock_times(df: DataFrame, cols: list[str] | None = None, upper: int = 2400) -> DataFrame:
    """Keep rows whose clock times are all below ``upper`` (no lower bound)."""
    cols = CLOCK_TIMES if cols is None else cols
    return df.filter(all_true([F.col(c) < upper for c in cols]))


def filter_positive(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Keep rows whose durations are all strictly positive; nulls are dropped."""
    cols = DURATIONS if cols is None else cols
    return df.filter(all_true([F.col(c) > 0 for c in cols]))


def require_not_null(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Drop rows with a null in any of ``cols``."""
    cols = REQUIRED_MEASURES if cols is None else cols
    return df.filter(all_true([F.col(c).isNotNull() for c in cols]))


def drop_columns(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Remove the mostly empty columns."""
    cols = SPARSE_COLUMNS if cols is None else cols
    return df.drop(*cols)


def numeric_columns(df: DataFrame) -> list[str]:
    """Names of the numeric columns of ``df``."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, _NUMERIC)]


def fill_numeric_nulls(df: DataFrame, value: int = 0, cols: list[str] | None = None) -> DataFrame:
    """Replace null (and NaN) by ``value`` in every numeric column, or in ``cols``."""
    cols = numeric_columns(df) if cols is None else cols
    return df.na.fill(value, cols)


def threshold_label(df: DataFrame, col: str = "ArrDelay", threshold: float = 0, out: str = "Delayed",
                    dtype: str = "int") -> DataFrame:
    """1 when ``col`` is strictly above ``threshold``, else 0 (null included)."""
    label = F.when(F.col(col) > threshold, 1).otherwise(0).cast(dtype)
    return df.withColumn(out, label)


def select_columns(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Narrow to the given columns (by default the thirteen delay inputs and the label)."""
    cols = DELAY_INPUTS + ["Delayed"] if cols is None else cols
    return df.select(*cols)


# Cleaning rules, in the order a rejected row is attributed to them: the
# reason name and the test a usable row passes.
def reject_rules() -> list[tuple[str, Column]]:
    """(reason, test) pairs in attribution order."""
    return [
        ("dep_time", F.col("DepTime") < 2400),
        ("arr_time", F.col("ArrTime") < 2400),
        ("elapsed", F.col("ActualElapsedTime") > 0),
        ("scheduled_elapsed", F.col("CRSElapsedTime") > 0),
        ("air_time", F.col("AirTime") > 0),
        ("arr_delay", F.col("ArrDelay").isNotNull()),
        ("distance", F.col("Distance").isNotNull()),
    ]


def usable(df: DataFrame) -> DataFrame:
    """The row filter of cleaning: clock times, positive durations, required measures."""
    return require_not_null(filter_positive(filter_clock_times(df)))


def clean_flights(raw: DataFrame) -> DataFrame:
    """The cleaning recipe: filter, drop sparse columns, cast, zero-fill, label.

    Filters act on the raw columns before the fill, so a missing clock time
    or duration can never survive as 0.  Extra numeric columns pass through
    and are zero-filled too.
    """
    kept = drop_columns(usable(raw))
    cast = cast_columns(kept)
    filled = fill_numeric_nulls(cast)
    labelled = threshold_label(filled, dtype="float")
    ordered = [c for c in CLEAN_NAMES if c in labelled.columns]
    extra = [c for c in labelled.columns if c not in ordered]
    return labelled.select(*ordered, *extra)


def reject_reason() -> Column:
    """The first cleaning rule a row fails, or null for a usable row."""
    expr = None
    for reason, ok in reversed(reject_rules()):
        failed = ~passes(ok)
        expr = F.when(failed, F.lit(reason)) if expr is None else F.when(failed, F.lit(reason)).otherwise(expr)
    return expr


def clean_rejects(raw: DataFrame) -> DataFrame:
    """The rows cleaning drops, unchanged, each with the first rule it fails."""
    return raw.withColumn("reason", reject_reason()).filter(F.col("reason").isNotNull())
