"""Comparison of all rows within large groups, tile against tile."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TILE_ROWS = 1000


def compare_tiles(rows: DataFrame, group: list[str], key: str, compare: Callable[[pa.Table, pa.Table], pa.Table],
                  schema: str, tile_rows: int = TILE_ROWS) -> DataFrame:
    """What ``compare`` returns for each pair of tiles (x, y) of each group, each tile with itself included.

    ``rows`` carries the size of its group in the column ``rows``.  A group is cut by a hash of ``key`` into
    tiles of about ``tile_rows``, and every pair of tiles is a task of its own, so the memory of a task does
    not grow with the group.  Only rows that ``compare`` returns leave the task.
    """
    tiles = F.ceil(F.col("rows") / tile_rows).cast("int")
    dealt = (rows.withColumn("_tiles", tiles).withColumn("_own", F.pmod(F.xxhash64(key, F.lit(7)), F.col("_tiles")).cast("int"))
             .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_tiles") - 1)))
             .withColumn("_x", F.least("_own", "_other")).withColumn("_y", F.greatest("_own", "_other")))

    def run(table: pa.Table) -> pa.Table:
        own, x, y = (table[c] for c in ("_own", "_x", "_y"))
        if x[0] == y[0]:
            return compare(table, table)
        return compare(table.filter(pa.compute.equal(own, x)), table.filter(pa.compute.equal(own, y)))

    return dealt.groupBy(*group, "_x", "_y").applyInArrow(run, schema)
