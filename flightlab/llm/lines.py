"""Removal of boilerplate lines: lines that a large share of a site's pages contain."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlab.session import new_work_dir


def boilerplate_lines(pages: DataFrame, site: str, text: str = "text", ratio: float = 0.02, least: int = 5) -> DataFrame:
    """Hashes of the lines that more than ``ratio`` of a site's pages contain, and at least ``least`` pages, as one
    array per site.

    A line counts once per page, without the white space around it; empty lines do not count.  Pages of the same
    lines count as one, so that a page with many copies does not lose its text.  Lines are counted before they
    move, so a line on every page of a large site is no hot key, and a site's array holds at most the mean number
    of lines of its pages divided by ``ratio``.
    """
    named = pages.select(_name(site).alias("_site"), F.array_distinct(_hashes(text)).alias("lines")).distinct()
    totals = named.groupBy("_site").agg(F.count("*").alias("pages"))
    counts = named.select("_site", F.explode("lines").alias("line")).groupBy("_site", "line").agg(F.count("*").alias("n"))
    common = counts.where(F.col("n") >= least).join(totals, "_site").where(F.col("n") > F.col("pages") * ratio)
    return common.groupBy("_site").agg(F.collect_list("line").alias("boilerplate"))


def drop_boilerplate(pages: DataFrame, site: str, text: str = "text", ratio: float = 0.02, least: int = 5) -> DataFrame:
    """The pages, all of them, with ``text`` less the boilerplate lines of their site, and ``n_dropped``, the
    lines dropped.

    Lines that stay keep their order and white space.  A null text stays null, and a null site is a site of its
    own.  Repeated rows all stay, and other columns too, but for one named ``n_dropped``.

    The boilerplate is written to the shared folder: Spark then knows its size, and broadcasts it only if it
    is small.
    """
    spark, path = pages.sparkSession, new_work_dir(pages.sparkSession, "boilerplate")
    found = boilerplate_lines(pages, site, text, ratio, least)
    found.write.parquet(path)
    found = spark.read.schema(found.schema).parquet(path)
    lines = F.arrays_zip(F.split("text", "\n").alias("line"), _hashes("text", keep_empty=True).alias("hash"))
    kept = F.filter(lines, lambda x: ~F.array_contains("boilerplate", x["hash"]) | x["hash"].isNull())
    has = F.col("boilerplate").isNotNull() & F.col("text").isNotNull()
    cleaned = (pages.select(F.struct("*").alias("page"), _name(site).alias("_site"), F.col(text).alias("text")).join(found, "_site", "left")
               .withColumn("kept", F.when(has, F.transform(kept, lambda x: x["line"]))))
    dropped = F.when(has, F.size(F.split("text", "\n")) - F.size("kept")).otherwise(0)
    joined = F.when(has, F.array_join("kept", "\n")).otherwise(F.col("text"))
    return cleaned.select(*((joined if c == text else F.col("page")[c]).alias(c) for c in pages.columns if c != "n_dropped"),
                          dropped.alias("n_dropped"))


def _name(site: str) -> Column:
    return F.coalesce(F.concat(F.lit("="), F.col(site).cast("string")), F.lit(""))


def _hashes(text: str, keep_empty: bool = False) -> Column:
    """One hash per line of a text, null for an empty line or left out."""
    bare = lambda x: F.trim(x, F.lit(" \t\x0b\f\r"))
    hashes = F.transform(F.split(text, "\n"), lambda x: F.when(bare(x) != "", F.xxhash64(bare(x))))
    return hashes if keep_empty else F.filter(hashes, lambda h: h.isNotNull())
