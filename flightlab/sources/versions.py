"""Tables that grow by whole commits, on any storage Spark can write to.

A table is a folder of parts and of numbered versions; each version lists the parts that belong to it.  A commit writes
its new parts first and then the version that names them, so readers see the old table until the new one is complete, and
what a stopped commit wrote is never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def storage(spark: SparkSession, path: str):
    """The Hadoop file system of a path, and the path as one of its own."""
    context = spark.sparkContext
    at = context._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(context._jsc.hadoopConfiguration()), at


def publish(spark: SparkSession, path: str, write: Callable[[str], object]) -> str:
    """Let ``write`` fill a hidden folder beside ``path``, which then takes that name.

    An existing ``path`` is refused and left as it is.  After a stop, the same call can be made again; what the stopped
    run left stays in its hidden folder.
    """
    files, target = storage(spark, path)
    if files.exists(target):
        raise FileExistsError(path)
    files.mkdirs(target.getParent())
    _, attempt = storage(spark, f"{target.getParent().toString()}/_{target.getName()}-{uuid.uuid4().hex[:12]}")
    write(attempt.toString())
    if files.exists(target) or not files.rename(attempt, target):
        raise FileExistsError(f"{path} could not be published; its rows are in {attempt.toString()}")
    return path


def _newest(spark: SparkSession, folder: str) -> int:
    files, versions = storage(spark, f"{folder}/versions")
    if not files.exists(versions):
        return 0
    names = [status.getPath().getName() for status in files.listStatus(versions)]
    return max((int(n) for n in names if n.isdigit()), default=0)


def parts_of(spark: SparkSession, folder: str) -> list[str]:
    """The parts of the newest version; none before the first commit."""
    newest = _newest(spark, folder)
    return sorted(r[0] for r in spark.read.text(f"{folder}/versions/{newest}").collect()) if newest else []


def commit_part(spark: SparkSession, folder: str, write: Callable[[str], object]) -> str:
    """Add the part that ``write`` fills to the table.  If another commit came first, this one fails and can be repeated."""
    newest, known = _newest(spark, folder), parts_of(spark, folder)
    part = f"part-{uuid.uuid4().hex[:12]}"
    write(f"{folder}/{part}")
    names = spark.createDataFrame([(n,) for n in [*known, part]], "part string")
    publish(spark, f"{folder}/versions/{newest + 1}", lambda path: names.coalesce(1).write.text(path))
    return f"{folder}/{part}"


def read_parts(spark: SparkSession, folder: str, schema: StructType, inside: str = "") -> DataFrame:
    """All rows of the newest version (of the folder ``inside`` each part, if given)."""
    rows = spark.createDataFrame([], schema)
    for part in parts_of(spark, folder):
        try:
            rows = rows.unionByName(spark.read.schema(schema).parquet(f"{folder}/{part}/{inside}").select(*schema.names))
        except AnalysisException as error:
            # Spark writes no file for a part without rows that is stored by columns.
            if error.getCondition() not in ("UNABLE_TO_INFER_SCHEMA", "PATH_NOT_FOUND"):
                raise
    return rows
