"""Bernoulli sampling and random train/test splits.

Both draw one uniform number per row with ``rand(seed)``: every row is kept
or placed independently (repeated rows too), in a single narrow pass.  The
draws depend on the seed and on the input's partition layout, so the same
seed over the same files gives the same rows.  Inputs that come out of a
shuffle should be materialised first, so that re-reading them cannot move a
row between the parts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keyed_uniform(seed: int, key: list[str]):
    """A number in [0, 1) drawn from the seed and a row's key columns.

    The draw depends on the values only, so it is the same under any
    partitioning or file layout; rows with equal keys get equal draws.
    """
    text = F.concat_ws(":", F.lit(str(seed)), *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in key])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)


def sample_rows(df: DataFrame, fraction: float, seed: int, key: list[str] | None = None) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    Without ``key`` the draws are Spark's seeded per-partition sequence;
    with ``key`` they come from the key columns (see ``keyed_uniform``).
    """
    if key:
        return df.filter(keyed_uniform(seed, key) < fraction)
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def assign_split(df: DataFrame, weights: dict[str, float], seed: int, out: str = "split",
                 key: list[str] | None = None) -> DataFrame:
    """Label each row with one part name, drawn with the given weights.

    One uniform draw per row picks the part, so the parts are disjoint and
    together hold every row exactly once.  With ``key`` the draw comes from
    the key columns and does not depend on the layout.
    """
    total = float(sum(weights.values()))
    # A column of its own: in a chain of conditions, each one would draw anew.
    df = df.withColumn("_draw", keyed_uniform(seed, key) if key else F.rand(seed))
    u = F.col("_draw")
    expr = None
    upper = 0.0
    names = list(weights)
    for name in names[:-1]:
        upper += weights[name] / total
        expr = F.when(u < upper, name) if expr is None else expr.when(u < upper, name)
    last = F.lit(names[-1])
    expr = last if expr is None else expr.otherwise(last)
    return df.withColumn(out, expr).drop("_draw")


def train_test_split(df: DataFrame, train: float, seed: int,
                     key: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Two disjoint parts, ``train`` and ``1 - train`` of the rows on average."""
    labelled = assign_split(df, {"train": train, "test": 1.0 - train}, seed, out="_part", key=key)
    return (labelled.filter(F.col("_part") == "train").drop("_part"),
            labelled.filter(F.col("_part") == "test").drop("_part"))
