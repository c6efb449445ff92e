"""Column expressions shared by the operators (all JVM-side, codegen-friendly)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_true(conditions: list[Column]) -> Column:
    """AND of the conditions; a null condition makes the whole test fail in a filter."""
    return reduce(lambda a, b: a & b, conditions)


def passes(condition: Column) -> Column:
    """True only when ``condition`` is true (null counts as failing)."""
    return F.coalesce(condition, F.lit(False))


def hour_of_hhmm(col: str) -> Column:
    """The hour of an hhmm clock value: hhmm divided by 100, rounded down."""
    return F.floor(F.col(col) / 100).cast("int")


def any_positive(cols: list[str]) -> Column:
    """True when any of the columns is above 0."""
    return F.greatest(*[F.col(c) for c in cols]) > 0 if len(cols) > 1 else F.col(cols[0]) > 0


def rate(flag: Column) -> Column:
    """Share of rows where ``flag`` is 1 (an average of a 0/1 column)."""
    return F.avg(flag.cast("double"))
