"""Work tables in the cluster's shared folder, which cut lineage and survive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edpanel.session import new_work_dir


def written(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame as Parquet in a new work folder and read it back."""
    spark = df.sparkSession
    path = new_work_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """`name`, with underscores after it as long as `df` has such a column."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


#: Keys that a join may treat as common, at most.
COMMON_KEYS = 1 << 16


def join_counted(rows: DataFrame, table: DataFrame, key: str, uses: str, most: int = COMMON_KEYS) -> DataFrame:
    """Inner join of `rows` with a table that has one row per key and says how many rows use it.

    A key that more than one in `most` rows use is common.  There are fewer than `most` such
    keys, whatever the size of the data, so they are broadcast.  All others are joined
    by a shuffle, in which none of them can fill a task.
    """
    total = table.agg(F.coalesce(F.sum(uses), F.lit(0))).first()[0]
    is_common = F.col(uses) * most > F.lit(total)
    common = F.broadcast(table.where(is_common))
    rare = rows.join(common.select(key), key, "left_anti").join(table.where(~is_common).hint("merge"), key)
    return rows.join(common, key).unionByName(rare)
