"""Changes that break an organisation's series: a new code that takes over, and a shift to a new level."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edpanel.functions.measures import attendances, emergency_total
from edpanel.schema import ENTITY, LONG_WAIT, PERIOD
from edpanel.session import new_work_dir

#: A successor's size differs from its predecessor's by at most this share.
MOST_DIFFERENCE = 0.2
#: Reports on one level, at least.
SHORTEST_LEVEL = 12


def _hand_overs(facts: DataFrame, orgs: DataFrame) -> DataFrame:
    """Organisations that may end or begin at a hand-over: (ParentOrg, at, is_new, code, size, last_period, first_period)."""
    months = facts.select(PERIOD).distinct()
    # The table's months are few, so one task can number them.
    following = months.select(F.col(PERIOD).alias("last_period"), F.lead(PERIOD).over(Window.orderBy(PERIOD)).alias("at"))
    spans = (facts.groupBy(F.col(ENTITY).alias("code"))
             .agg(F.avg(attendances()).alias("size"), F.min(PERIOD).alias("first_period"), F.max(PERIOD).alias("last_period"))
             .join(orgs.select(F.col(ENTITY).alias("code"), "ParentOrg"), "code").where("size > 0 and ParentOrg is not null"))
    columns = ["ParentOrg", "at", "is_new", "code", "size", "first_period", "last_period"]
    old = spans.join(F.broadcast(following.where("at is not null")), "last_period").withColumn("is_new", F.lit(False))
    # Most organisations began in the table's first month, so they took over from none.
    new = (spans.withColumn("at", F.col("first_period")).withColumn("is_new", F.lit(True))
           .join(F.broadcast(following.select("at").where("at is not null")), "at", "left_semi"))
    return old.select(columns).unionAll(new.select(columns))


def organisation_successors(facts: DataFrame, orgs: DataFrame, most: float = MOST_DIFFERENCE) -> DataFrame:
    """One-to-one matches of organisations that ended with ones that began in the next month under the same parent.

    Sizes are mean monthly attendances.  The pair with the least relative difference is matched
    first, ties by the lower old and then new code.  On a line of sizes an organisation's best partner is
    always the nearest one below or above, so each round looks only at those two and matches
    all pairs that are each other's best; no group's pairs are ever listed.
    """
    spark = facts.sparkSession
    work = new_work_dir(spark, "successors")
    _hand_overs(facts, orgs).write.parquet(f"{work}/open-0")
    group = ["ParentOrg", "at"]
    here = F.struct("size", "code", "first_period", "last_period")
    # Both frames begin at the first row, so each is a running value; one that ends at the last row is worked out anew for every row.
    below, above = (Window.partitionBy(*group).orderBy(order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
                    for order in (F.asc("size"), F.desc("size")))
    matched, turn = [], 0
    while True:
        rows = spark.read.parquet(f"{work}/open-{turn}")
        # Of equally large ones on a side, the lower code goes first; the others wait for the next round.
        first = rows.groupBy(*group, "is_new", "size").agg(F.min(F.struct("code", "first_period", "last_period")).alias("f")).select(*group, "is_new", "size", "f.*")
        near = first.select("*", *(F.when(F.col("is_new"), pick(F.when(~F.col("is_new"), here)).over(side))
                                   .otherwise(pick(F.when(F.col("is_new"), here)).over(side)).alias(name)
                                   for name, pick, side in (("low", F.max, below), ("high", F.min, above))))
        pairs = near.select(*group, "is_new", here.alias("own"), F.explode(F.array("low", "high")).alias("other")).where("other is not null")
        pairs = pairs.select(*group, "is_new", F.when(F.col("is_new"), F.col("other")).otherwise(F.col("own")).alias("old"),
                             F.when(F.col("is_new"), F.col("own")).otherwise(F.col("other")).alias("new"))
        pairs = pairs.select("is_new", F.col("old.code").alias("old_code"), F.col("new.code").alias("new_code"), "old.last_period", "new.first_period",
                             (F.abs(F.col("new.size") - F.col("old.size")) / F.col("old.size")).alias("difference")).where(F.col("difference") <= most)
        best = F.min(F.struct("difference", "old_code", "new_code", "last_period", "first_period")).alias("pair")
        both = (pairs.groupBy("is_new", F.when(F.col("is_new"), F.col("new_code")).otherwise(F.col("old_code")).alias("code")).agg(best)
                .groupBy("pair").count().where("count = 2"))
        both.select("pair.*").write.parquet(f"{work}/matched-{turn}")
        found = spark.read.parquet(f"{work}/matched-{turn}")
        matched.append(f"{work}/matched-{turn}")
        if found.isEmpty():
            return spark.read.parquet(*matched).select("old_code", "new_code", "last_period", "first_period", "difference")
        gone = found.select(F.explode(F.array(F.struct(F.lit(False).alias("is_new"), F.col("old_code").alias("code")),
                                              F.struct(F.lit(True).alias("is_new"), F.col("new_code").alias("code")))).alias("g")).select("g.*")
        turn += 1
        rows.join(gone, ["is_new", "code"], "left_anti").write.parquet(f"{work}/open-{turn}")


def split_levels(values: np.ndarray, shortest: int = SHORTEST_LEVEL) -> list[int]:
    """Where the levels of a series begin, for the split with the least n * ln(1 + S / n) + 2 * k * ln(n).

    S sums the squared distances from each run's mean and k counts the runs.  Ties go
    to fewer runs, then to the earlier break.  Every split is considered, by dynamic programming from the end.
    """
    n = len(values)
    centred = values - values.mean()
    sums, squares = np.concatenate([[0], np.cumsum(centred)]), np.concatenate([[0], np.cumsum(centred ** 2)])
    slack = 1e-9 * (1 + squares[-1])  # rounding must not decide between equal splits

    def spread(start: int, ends: np.ndarray) -> np.ndarray:
        return np.maximum(0, squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start))

    places = np.arange(n)
    rest = np.array([spread(start, np.array([n]))[0] if n - start >= shortest else np.inf for start in places])
    rest[0] = spread(0, np.array([n]))[0]
    costs, nexts = [rest[0]], []
    for k in range(2, n // shortest + 1):
        best, after = np.full(n, np.inf), np.zeros(n, dtype=int)
        for start in range(0, n - k * shortest + 1):
            ends = np.arange(start + shortest, n - (k - 1) * shortest + 1)
            found = spread(start, ends) + rest[ends]
            after[start] = ends[np.flatnonzero(found <= found.min() + slack)[0]]
            best[start] = found.min()
        rest = best
        costs.append(best[0])
        nexts.append(after)
    scores = n * np.log1p(np.array(costs) / n) + 2 * np.arange(1, len(costs) + 1) * np.log(n)
    runs = int(np.flatnonzero(scores <= scores.min() + 1e-9 * (1 + abs(scores.min())))[0]) + 1
    begins = [0]
    for k in range(runs, 1, -1):
        begins.append(int(nexts[k - 2][begins[-1]]))
    return begins


def trend_level_shifts(facts: DataFrame, shortest: int = SHORTEST_LEVEL) -> DataFrame:
    """Each organisation's long waits and emergency admissions as runs of months on one level.

    A series holds one value for each month, so it fits into a row, and its best split is found there.
    """
    series = F.explode(F.array(F.struct(F.lit("long_waits").alias("measure"), F.col(LONG_WAIT).alias("value")),
                               F.struct(F.lit("emergency").alias("measure"), emergency_total().alias("value")))).alias("s")
    rows = (facts.select(ENTITY, PERIOD, series).where("s.value is not null").groupBy(ENTITY, "s.measure")
            .agg(F.sort_array(F.collect_list(F.struct(PERIOD, F.col("s.value").cast("double").alias("value")))).alias("points")))

    def begin(lists: pa.Array) -> pa.Array:
        return pa.array([split_levels(np.array(values, dtype=float), shortest) for values in lists.to_pylist()], pa.list_(pa.int32()))

    begins = F.arrow_udf(begin, "array<int>")(F.transform("points", lambda p: p["value"]))
    ends = F.concat(F.slice("begins", F.lit(2), F.size("begins")), F.array(F.size("points")))
    split = rows.withColumn("begins", begins).select(ENTITY, "measure", "points", F.posexplode(F.arrays_zip("begins", ends.alias("ends"))).alias("at", "run"))
    run = F.slice("points", F.col("run.begins") + 1, F.col("run.ends") - F.col("run.begins"))
    total = F.aggregate("values", F.lit(0.0), lambda total, p: total + p["value"])
    return (split.select(ENTITY, "measure", (F.col("at") + 1).alias("segment"), run.alias("values"))
            .select(ENTITY, "measure", "segment", F.element_at("values", 1)[PERIOD].alias("first_period"),
                    F.element_at("values", -1)[PERIOD].alias("last_period"), F.size("values").cast("bigint").alias("reports"),
                    (total / F.size("values")).alias("level")))
