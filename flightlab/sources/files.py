"""CSV and table writers and readers for job outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from flightlab.sources.versions import publish


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write a folder of comma-separated part files with a header line.

    The default mode refuses an existing folder and then writes nothing.
    """
    (df.write.mode(mode).option("header", True).option("sep", ",")
     # Keep codes exactly as they are: no trimming of leading or trailing spaces.
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))
    return path


def publish_csv(df: DataFrame, path: str) -> str:
    """Write CSV as ``write_csv`` does, but let ``path`` appear only once the folder is complete."""
    return publish(df.sparkSession, path, lambda attempt: write_csv(df, attempt))


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None, **options) -> DataFrame:
    """Read CSV with a header; with no schema the types are inferred from the text."""
    reader = (spark.read.option("header", True)
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    for key, value in options.items():
        reader = reader.option(key, value)
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    return reader.schema(schema).csv(path)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write a Parquet table folder."""
    df.write.mode(mode).parquet(path)
    return path
