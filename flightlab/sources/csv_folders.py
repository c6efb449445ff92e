"""Folders of CSV files as one table, whatever the column order of each file."""

from __future__ import annotations

import csv
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from flightlab.sources.versions import storage

#: Fields that stand for a missing value, by common convention of data tools.
NULL_TOKENS = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA",
               "NULL", "NaN", "None", "n/a", "nan", "null")


def csv_headers(spark: SparkSession, folder: str, encoding: str = "ISO-8859-1", suffix: str = ".csv") -> dict[tuple[str, ...], list[str]]:
    """The CSV files under a folder by their header; only first lines are read.  Empty files are left out, as are names
    that start with a dot or an underscore."""
    java = spark.sparkContext._jvm.java.io
    files, root = storage(spark, folder)
    found: dict[tuple[str, ...], list[str]] = {}
    listed = files.listFiles(root, True)
    while listed.hasNext():
        path = listed.next().getPath()
        if path.getName().endswith(suffix) and path.getName()[0] not in "._":
            lines = java.BufferedReader(java.InputStreamReader(files.open(path), encoding))
            line = lines.readLine()
            lines.close()
            if line:
                found.setdefault(tuple(next(csv.reader([line]))), []).append(path.toString())
    return found


def read_csv_folder(spark: SparkSession, folder: str, schema: StructType, null_tokens: tuple[str, ...] = NULL_TOKENS,
                    encoding: str = "ISO-8859-1", quote: str = '"', escape: str = '"') -> DataFrame:
    """All records of the CSV files under a folder, in the layout of ``schema``.

    Columns are matched by the names in each file's header: further columns are left out, and one that a file lacks is
    null.  Fields equal to a null token are null, quoted or not; others keep their text, outer spaces included, and are
    null only if they do not parse as their column's type.

    Files with the same header are one scan of Spark's own reader, so large files are split over tasks.  Quoted fields may
    hold separators and quotes but no line breaks.
    """
    tables = []
    for header, paths in sorted(csv_headers(spark, folder, encoding).items()):
        # Numbered names, as a header may repeat a name; the first column of a name counts.
        names = StructType()
        for i in range(len(header)):
            names.add(f"_{i}", StringType())
        rows = (spark.read.schema(names).option("header", True).option("enforceSchema", True).option("encoding", encoding)
                .option("quote", quote).option("escape", escape).option("nullValue", "").option("emptyValue", "")
                .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(paths))
        text = lambda name: F.when(~F.col(f"_{header.index(name)}").isin(*null_tokens), F.col(f"_{header.index(name)}"))
        tables.append(rows.select(*((text(f.name) if f.name in header else F.lit(None)).try_cast(f.dataType).alias(f.name) for f in schema)))
    return reduce(DataFrame.unionAll, tables) if tables else spark.createDataFrame([], schema)
