"""Column profiles that merge: the profile of several tables follows from theirs, without their rows.

Counts, sums and extremes add up exactly.  Distinct values and quartiles come from sketches of a few kilobytes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: 2**12 registers count distinct values with a relative error of 1.6 % (one standard deviation).
DISTINCT_BITS = 12
#: Values that a level of a quantile sketch holds; ranks are then off by about 0.4 % of the rows.
QUANTILE_SIZE = 800


def partial_profiles(df: DataFrame, by: str, numbers: list[str], texts: list[str]) -> DataFrame:
    """One row per group of ``by`` and column, in a form that ``merged_profile`` combines.

    All columns are summed up in one pass; only these sums are shuffled.  ``numbers`` hold whole numbers.
    """
    def summary(name: str) -> Column:
        value, number = F.col(name), name in numbers
        whole = value.cast("bigint") if number else F.lit(None).cast("bigint")
        return F.struct(
            F.lit(name).alias("column"), F.count(value).alias("count"), F.count_if(value.isNull()).alias("nulls"),
            F.sum(whole).alias("total"), F.var_pop(whole.cast("double")).alias("variance"), F.min(whole).alias("min"), F.max(whole).alias("max"),
            # Hashes let an empty text count as a value.
            F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), F.lit(DISTINCT_BITS)).alias("values"),
            (F.kll_sketch_agg_bigint(whole, F.lit(QUANTILE_SIZE)) if number else F.lit(None).cast("binary")).alias("ranks"))

    columns = [*numbers, *texts]
    wide = df.groupBy(by).agg(*[summary(c).alias(f"s{i}") for i, c in enumerate(columns)])
    return wide.select(by, F.inline(F.array(*[F.col(f"s{i}") for i in range(len(columns))])))


def merged_profile(partial: DataFrame) -> DataFrame:
    """Per column: ``count`` of values, ``nulls``, ``distinct`` values, ``mean``, sample ``stddev``, ``min``, quartiles and
    ``max``.  The last six are null for text columns and columns without values."""
    n, mean = F.col("count").cast("double"), F.try_divide(F.col("total").cast("double"), F.col("count"))
    column = Window.partitionBy("column")
    # The spread around the common mean is that within the parts and that of their means.
    common = F.try_divide(F.sum("total").over(column).cast("double"), F.sum("count").over(column))
    spread = partial.withColumn("squares", n * (F.col("variance") + (mean - common) * (mean - common)))
    whole = spread.groupBy("column").agg(
        F.sum("count").alias("count"), F.sum("nulls").alias("nulls"), F.hll_sketch_estimate(F.hll_union_agg("values")).alias("distinct"),
        F.sum("total").alias("total"), F.sum("squares").alias("squares"), F.min("min").alias("min"), F.max("max").alias("max"),
        F.kll_merge_agg_bigint(F.when(F.col("min").isNotNull(), F.col("ranks"))).alias("ranks"))
    quartile = lambda q: F.when(F.col("min").isNotNull(), F.kll_sketch_get_quantile_bigint("ranks", F.lit(q))).cast("double")
    return whole.select(
        "column", "count", "nulls", "distinct",
        F.when(F.col("min").isNotNull(), F.try_divide(F.col("total").cast("double"), F.col("count"))).alias("mean"),
        F.when(F.col("min").isNotNull() & (F.col("count") > 1), F.sqrt(F.col("squares") / (F.col("count") - 1))).alias("stddev"),
        F.col("min").cast("double").alias("min"), quartile(0.25).alias("p25"), quartile(0.5).alias("p50"), quartile(0.75).alias("p75"),
        F.col("max").cast("double").alias("max"))
