"""Column profiles of a table: counts, missing values, moments, quartiles, top values.

Profiles are computed in as few passes as possible:

* numeric summaries come from a per-column value histogram
  (``groupBy(column, value).count()`` over the unpivoted columns, combined
  on the map side), then running counts over each column's distinct values
  (a distributed prefix sum over value ranges) for the exact quartiles, and
  two passes over the distinct values for mean and deviation.  Nothing
  sorts raw rows, and no column's values are gathered in one task.  The
  sketch-based ``approx`` variant is one wide aggregation of sketches and needs
  no shuffle of values at all;
* null counts and ranges are one wide aggregate, reshaped to one row per column;
* text columns are counted per (column, value) the same way.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlab.operators.cleaning import numeric_columns
from flightlab.operators.stats import running_totals
from flightlab.session import stored

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def _rows(wide: DataFrame, structs: list[Column]) -> DataFrame:
    """Reshape a one-row (or per-group) wide result into one row per struct."""
    return wide.select(F.inline(F.array(*structs)))


def _long(df: DataFrame, cols: list[str], dtype: str) -> DataFrame:
    """(column, value) rows for the given columns, values cast to one type."""
    cast = df.select(*[F.col(c).cast(dtype).alias(c) for c in cols])
    return cast.unpivot([], cols, "column", "value")


def string_columns(df: DataFrame) -> list[str]:
    """Names of the text columns of ``df``."""
    return [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]


def histogram(df: DataFrame, cols: list[str], dtype: str = "double") -> DataFrame:
    """(column, value, cnt) for every distinct value of each column, null included.

    One scan unpivots the columns (a pipelined Expand) and the count is
    combined on the map side, so the shuffle carries distinct values per
    task, not rows.  Each column also has a null value, of count 0 if it has
    no nulls, so a column without rows still appears.
    """
    every = F.explode(F.array(*[F.lit(c) for c in cols])).alias("column")
    none = df.sparkSession.range(1).select(every, F.lit(None).cast(dtype).alias("value"), F.lit(0).alias("n"))
    return (_long(df, cols, dtype).withColumn("n", F.lit(1)).unionByName(none)
            .groupBy("column", "value").agg(F.sum("n").alias("cnt")))


def exact_summary(df: DataFrame, cols: list[str], probs: dict[str, float] | None = None) -> DataFrame:
    """count, mean, sample stddev, min, max and interpolated quantiles per column, from one histogram.

    Quantile q is linearly interpolated at position (n-1)q of the sorted
    non-null values.  Running counts over each column's distinct values
    come from a distributed prefix sum (value ranges per column), so even a
    column with a distinct value per row is never sorted in one task.  Mean
    and deviation are computed in two passes over the distinct values
    (exact for whole numbers).
    """
    probs = QUARTILES if probs is None else probs
    present = F.col("value").isNotNull()
    hist = stored(histogram(df, cols), "histogram").select(
        "column", "value", "cnt",
        F.when(present, F.col("cnt")).otherwise(F.lit(0)).alias("c"),
        F.when(present, F.col("value") * F.col("cnt")).otherwise(F.lit(0.0)).alias("vc"))
    ranked = (running_totals(hist, "value", ["c", "vc"], descending=False, by=["column"])
              .withColumnRenamed("c_running", "cum").withColumnRenamed("c_total", "n")
              .withColumn("mean", F.try_divide(F.col("vc_total"), F.col("n"))))
    dev = F.col("value") - F.col("mean")
    aggs = [F.first("n").alias("count"), F.first("mean").alias("mean"),
            F.sum(F.when(present, F.col("cnt") * dev * dev)).alias("m2"),
            F.min("value").alias("min"), F.max("value").alias("max")]
    for name, q in probs.items():
        pos = (F.col("n") - 1) * F.lit(q)
        lo, hi = F.floor(pos), F.ceil(pos)
        # The value at 0-based rank r is the smallest value whose running count exceeds r.
        aggs += [F.min(F.when(present & (F.col("cum") > lo), F.col("value"))).alias(f"{name}_lo"),
                 F.min(F.when(present & (F.col("cum") > hi), F.col("value"))).alias(f"{name}_hi"),
                 F.first(pos - lo).alias(f"{name}_frac")]
    per_col = ranked.groupBy("column").agg(*aggs)
    return per_col.select(
        "column", "count", F.when(F.col("count") > 0, F.col("mean")).alias("mean"),
        F.when(F.col("count") > 1, F.sqrt(F.col("m2") / (F.col("count") - 1))).alias("stddev"),
        "min",
        *[(F.col(f"{n}_lo") + (F.col(f"{n}_hi") - F.col(f"{n}_lo")) * F.col(f"{n}_frac")).alias(n) for n in probs],
        "max")


def approx_summary(df: DataFrame, cols: list[str], probs: dict[str, float] | None = None,
                   accuracy: int = 10000) -> DataFrame:
    """count, mean, sample stddev, min, max exactly and quantiles from mergeable sketches
    (rank error at most n / accuracy), in one pass over the table."""
    probs = QUARTILES if probs is None else probs

    def summary(name: str) -> Column:
        v = F.col(name).cast("double")
        return F.struct(F.lit(name).alias("column"), F.count(v).alias("count"), F.avg(v).alias("mean"),
                        F.stddev_samp(v).alias("stddev"), F.min(v).alias("min"), F.max(v).alias("max"),
                        F.percentile_approx(v, list(probs.values()), accuracy).alias("q"))

    wide = df.agg(*[summary(c).alias(f"s{i}") for i, c in enumerate(cols)])
    per_col = _rows(wide, [F.col(f"s{i}") for i in range(len(cols))])
    return per_col.select("column", "count", "mean", "stddev", "min",
                          *[F.col("q")[i].alias(n) for i, n in enumerate(probs)], "max")


def describe_numeric(df: DataFrame, cols: list[str] | None = None, exact: bool = True) -> DataFrame:
    """count, mean, sample stddev, min, quartiles and max of every numeric column."""
    cols = numeric_columns(df) if cols is None else cols
    summary = exact_summary(df, cols) if exact else approx_summary(df, cols)
    order = F.array_position(F.array(*[F.lit(c) for c in cols]), F.col("column"))
    return summary.select("column", "count", "mean", "stddev", "min", "p25", "p50", "p75", "max").orderBy(order)


def value_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """(column, value, cnt) for every value of the given text columns, nulls included."""
    return histogram(df, cols, "string")


def describe_categorical(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Non-null count, distinct count, most frequent value (ties to the smallest) and its count."""
    cols = string_columns(df) if cols is None else cols
    present = F.col("value").isNotNull()
    best = F.min(F.when(present, F.struct((-F.col("cnt")).alias("neg"), F.col("value").alias("v"))))
    per_col = value_counts(df, cols).groupBy("column").agg(
        F.coalesce(F.sum(F.when(present, F.col("cnt"))), F.lit(0)).cast("bigint").alias("count"),
        F.count(F.col("value")).alias("distinct"),
        best.alias("best"),
    )
    order = F.array_position(F.array(*[F.lit(c) for c in cols]), F.col("column"))
    return per_col.select("column", "count", "distinct", F.col("best.v").alias("top"),
                          (-F.col("best.neg")).alias("freq")).orderBy(order)


def null_counts(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Missing values per column, one row per column."""
    cols = df.columns if cols is None else cols
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"z{i}") for i, c in enumerate(cols)])
    return _rows(wide, [F.struct(F.lit(c).alias("column"), F.col(f"z{i}").alias("nulls"))
                        for i, c in enumerate(cols)])


def total_nulls(df: DataFrame) -> DataFrame:
    """Missing cells in the whole table."""
    missing = sum((F.col(c).isNull().cast("bigint") for c in df.columns), F.lit(0).cast("bigint"))
    return df.agg(F.coalesce(F.sum(missing), F.lit(0)).cast("bigint").alias("nulls"))


def missing_by_group(df: DataFrame, key: str, cols: list[str] | None = None) -> DataFrame:
    """Rows and nulls of every column, per value of ``key``."""
    cols = df.columns if cols is None else cols
    wide = df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"),
                               *[F.count_if(F.col(c).isNull()).alias(f"z{i}") for i, c in enumerate(cols)])
    return wide.select(key, "rows", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"z{i}").alias("nulls")) for i, c in enumerate(cols)
    ]))).select(key, "column", "rows", "nulls")


def period_coverage(df: DataFrame, year: str = "Year", month: str = "Month") -> DataFrame:
    """Earliest and latest (year, month) pair present, both parts from the same pair."""
    pair = F.when(F.col(year).isNotNull() & F.col(month).isNotNull(),
                  F.struct(F.col(year).alias("y"), F.col(month).alias("m")))
    span = df.agg(F.min(pair).alias("first"), F.max(pair).alias("last"))
    return span.select(F.col("first.y").alias(f"first_{year.lower()}"), F.col("first.m").alias(f"first_{month.lower()}"),
                       F.col("last.y").alias(f"last_{year.lower()}"), F.col("last.m").alias(f"last_{month.lower()}"))


def range_violations(df: DataFrame, bounds: dict[str, tuple[int, int]]) -> DataFrame:
    """Per column: min, max, values outside [lo, hi], and nulls."""
    aggs = []
    for i, (c, (lo, hi)) in enumerate(bounds.items()):
        x = F.col(c)
        aggs += [F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}"),
                 F.count_if((x < lo) | (x > hi)).alias(f"bad{i}"), F.count_if(x.isNull()).alias(f"z{i}")]
    wide = df.agg(*aggs)
    return _rows(wide, [F.struct(F.lit(c).alias("column"), F.col(f"lo{i}").alias("min"), F.col(f"hi{i}").alias("max"),
                                 F.col(f"bad{i}").alias("violations"), F.col(f"z{i}").alias("nulls"))
                        for i, c in enumerate(bounds)])


def duplicate_rows(df: DataFrame, out: str = "copies") -> DataFrame:
    """Distinct rows that occur two or more times, with their number of copies.

    Null equals null, as in grouping.  Counting whole rows would shuffle
    every row at full width, so a 64-bit hash of each row is counted first
    (combined on the map side): a row whose hash occurs once cannot be
    repeated.  Only rows that carry a repeated hash reach the exact grouping
    by all columns, which also sorts out hash collisions.  The repeated
    hashes are written to the shared folder first, so the join knows how many
    they are: few go to every task and no other row moves; many are met by one
    shuffle of the rows, and the grouping, which starts with the hash, needs
    no further one.
    """
    row_hash = F.xxhash64(*df.columns)
    repeated = df.groupBy(row_hash.alias("_h")).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= 2).select("_h")
    candidates = df.withColumn("_h", row_hash).join(stored(repeated, "repeated-hashes"), "_h", "left_semi")
    return candidates.groupBy("_h", *df.columns).agg(F.count(F.lit(1)).alias(out)).filter(F.col(out) >= 2).drop("_h")


def registration_problems(tail: Column, max_length: int = 10) -> dict[str, Column]:
    """The checks an aircraft registration can fail: placeholder ('0', '000000', 'UNKNOW...'),
    lower case, embedded spaces, over ``max_length`` characters.  Each is null for a null
    registration."""
    return {
        "placeholder": tail.rlike("^0+$") | F.upper(F.trim(tail)).startswith("UNKNOW"),
        "lower_case": tail != F.upper(tail),
        "with_spaces": tail.contains(" "),
        "over_long": F.length(tail) > max_length,
    }


def valid_registration(tail: Column, max_length: int = 10) -> Column:
    """True for a present registration that fails none of the checks."""
    failed = reduce(lambda a, b: a | b, registration_problems(tail, max_length).values())
    return tail.isNotNull() & ~failed


def tail_number_quality(df: DataFrame, keys: list[str], max_length: int = 10) -> DataFrame:
    """Counts of missing, placeholder, lower-case, spaced and over-long aircraft registrations
    per key, in one aggregation."""
    tail = F.col("TailNum")
    problems = registration_problems(tail, max_length)
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(tail.isNull()).alias("missing"),
        *[F.count_if(test).alias(name) for name, test in problems.items()],
    )
