"""Set operations over whole rows, null equal to null, that move only rows which may have an equal."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlab.session import stored


def row_hashes(df: DataFrame) -> DataFrame:
    """Every hash of a row, as ``_hash``, and the number ``n`` of rows that have it."""
    return df.select(F.xxhash64(*df.columns).alias("_hash")).groupBy("_hash").agg(F.count(F.lit(1)).alias("n"))


def distinct_rows(df: DataFrame, hashes: DataFrame | None = None) -> DataFrame:
    """Every row once.

    A hash of each row is counted first, unless the caller has the ``row_hashes`` already.  Rows whose hash occurs once
    cannot be repeated and pass as they are; only the others are compared column by column.  The repeated hashes are
    written out, so Spark knows their size and broadcasts them if they are few.
    """
    marked = df.withColumn("_hash", F.xxhash64(*df.columns))
    repeated = stored((row_hashes(df) if hashes is None else hashes).where("n > 1").select("_hash"), "repeated")
    once = marked.join(repeated, "_hash", "left_anti").select(*df.columns)
    return once.unionByName(marked.join(repeated, "_hash", "left_semi").select(*df.columns).distinct())


def rows_missing_from(new: DataFrame, held: DataFrame, hashes: DataFrame | None = None) -> DataFrame:
    """The distinct rows of ``new`` that ``held`` lacks.  Of ``held``, usually the larger, only rows with a hash found in
    ``new`` are compared; a caller that has the stored ``row_hashes`` of ``new`` can give them."""
    columns = new.columns
    hashes = (stored(row_hashes(new), "hashes") if hashes is None else hashes).select("_hash")
    near = held.select(*columns).withColumn("_hash", F.xxhash64(*columns)).join(hashes, "_hash", "left_semi").select(*columns)
    both = new.withColumn("_held", F.lit(False)).unionByName(near.withColumn("_held", F.lit(True)))
    return both.groupBy(*columns).agg(F.bool_or("_held").alias("_held")).where("not _held").select(*columns)
