"""Top-k selection, overall and within groups.

Overall top-k is ``orderBy(...).limit(n)``, which plans as
``TakeOrderedAndProject``: each task keeps its own n best rows and only those
reach the final merge, so no global sort happens.  The rank column is then
numbered over at most n rows.  Per-group top-k uses ``row_number`` with a
filter, which Spark turns into a window group limit applied before the
shuffle as well as after it, so a large group is cut to k rows per task first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(score: str, tie: str) -> list[Column]:
    return [F.col(score).desc_nulls_last(), F.col(tie).asc()]


def top_n(df: DataFrame, n: int, score: str, tie: str = "OrgCode",
          rank_name: str = "rank") -> DataFrame:
    """At most ``n`` rows with the highest ``score``, ties by ``tie`` ascending,
    numbered 1..n in ``rank_name``."""
    best = df.orderBy(*_order(score, tie)).limit(n)
    return best.withColumn(rank_name, F.row_number().over(Window.orderBy(*_order(score, tie))))


def top_n_per_group(df: DataFrame, n: int, groups: Sequence[str], score: str,
                    tie: str = "OrgCode", rank_name: str = "rank") -> DataFrame:
    """Ranks 1..n within each group by ``score`` descending, ties by ``tie``."""
    w = Window.partitionBy(*groups).orderBy(*_order(score, tie))
    return (df.withColumn(rank_name, F.row_number().over(w))
              .where(F.col(rank_name) <= n))
