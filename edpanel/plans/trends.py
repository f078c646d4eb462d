"""The four trend reports: top five by emergencies, top five by long waits,
and one organisation's series of either.

Top-five reports apply the cohort before ranking, score with partial
aggregates, keep the best n with a take-ordered step and then fetch the
series of those n organisations with a broadcast join whose size is bounded
by n.  Ties rank by ascending OrgCode, and organisations are always found by
code, never by name.  Results come ordered by rank and month (or by month
for one organisation); they hold at most n series, so the sort is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edpanel.functions.measures import emergency_total
from edpanel.operators.cohort import scored_complete_cohort, scored_positive_cohort
from edpanel.operators.series import series_by_entity
from edpanel.operators.topk import top_n
from edpanel.schema import ENTITY, LONG_WAIT, PERIOD


def emergency_series(facts: DataFrame) -> DataFrame:
    """One row per (OrgCode, Period) with its EmergencySum, nulls counted as 0."""
    return series_by_entity(facts, emergency_total(), "EmergencySum")


def top_emergency_trends(facts: DataFrame, orgs: DataFrame, n: int = 5) -> DataFrame:
    """Monthly emergency totals of the n complete reporters with the highest all-time total."""
    scores = (scored_complete_cohort(facts, F.sum(emergency_total()))
              .join(orgs.select(ENTITY, "OrgName"), ENTITY))
    top = top_n(scores, n, "score")
    return (facts.select(ENTITY, PERIOD, emergency_total().alias("EmergencySum"))
            .join(F.broadcast(top), ENTITY)
            .select(F.col("rank").cast("int"), ENTITY, "OrgName",
                    F.col("score").cast("bigint"), PERIOD,
                    F.col("EmergencySum").cast("bigint"))
            .orderBy("rank", PERIOD))


def top_long_wait_trends(facts: DataFrame, orgs: DataFrame, n: int = 5) -> DataFrame:
    """Monthly long waits of the n always-positive organisations with the highest peak month."""
    scores = (scored_positive_cohort(facts, F.max(LONG_WAIT))
              .join(orgs.select(ENTITY, "OrgName"), ENTITY))
    top = top_n(scores, n, "score")
    return (facts.select(ENTITY, PERIOD, LONG_WAIT).join(F.broadcast(top), ENTITY)
            .select(F.col("rank").cast("int"), ENTITY, "OrgName",
                    F.col("score").cast("bigint"), PERIOD,
                    F.col(LONG_WAIT).cast("bigint"))
            .orderBy("rank", PERIOD))


def org_long_wait_trend(facts: DataFrame, code: str) -> DataFrame:
    """One organisation's Twelveplus by month, nulls kept; the code matches exactly."""
    return (facts.where(F.col(ENTITY) == F.lit(code))
            .select(PERIOD, LONG_WAIT).orderBy(PERIOD))


def org_emergency_trend(facts: DataFrame, code: str) -> DataFrame:
    """One organisation's emergency total by month; months without a row are absent."""
    return (facts.where(F.col(ENTITY) == F.lit(code))
            .groupBy(PERIOD).agg(F.sum(emergency_total()).alias("EmergencySum"))
            .orderBy(PERIOD))


def trend_charts(facts: DataFrame, orgs: DataFrame, code: str, n: int = 5) -> DataFrame:
    """The data of all four charts: (chart, rank, OrgCode, OrgName, Period, value).

    A code that is no organisation's has no chart of its own.
    """
    def chart(name: str, rows: DataFrame, value: str) -> DataFrame:
        return rows.select(F.lit(name).alias("chart"), "rank", ENTITY, "OrgName", PERIOD, F.col(value).cast("bigint").alias("value"))

    def own(rows: DataFrame) -> DataFrame:
        named = orgs.where(F.col(ENTITY) == F.lit(code)).agg(F.max(F.struct("OrgName"))).scalar()
        return (rows.select("*", F.lit(code).alias(ENTITY), F.lit(None).cast("int").alias("rank"), named.alias("_named"))
                .where("_named is not null").withColumn("OrgName", F.col("_named.OrgName")))

    return (chart("top_long_waits", top_long_wait_trends(facts, orgs, n), LONG_WAIT)
            .unionAll(chart("top_emergencies", top_emergency_trends(facts, orgs, n), "EmergencySum"))
            .unionAll(chart("org_long_waits", own(org_long_wait_trend(facts, code)), LONG_WAIT))
            .unionAll(chart("org_emergencies", own(org_emergency_trend(facts, code)), "EmergencySum"))
            .orderBy("chart", "rank", PERIOD))


TOP_EMERGENCY_TRENDS_SQL = """
WITH months AS (SELECT count(DISTINCT Period) AS n FROM monthly_facts),
cohort AS (
  SELECT OrgCode FROM monthly_facts GROUP BY OrgCode
  HAVING count(DISTINCT Period) = (SELECT n FROM months)),
series AS (
  SELECT OrgCode, Period,
         sum(coalesce(EmergencyType1, 0) + coalesce(EmergencyType2, 0)
             + coalesce(EmergencyOther, 0)) AS EmergencySum
  FROM monthly_facts GROUP BY OrgCode, Period),
scores AS (
  SELECT s.OrgCode, o.OrgName, sum(s.EmergencySum) AS score
  FROM series s JOIN org_register o ON o.OrgCode = s.OrgCode
  WHERE s.OrgCode IN (SELECT OrgCode FROM cohort)
  GROUP BY s.OrgCode, o.OrgName),
top AS (
  SELECT *, row_number() OVER (ORDER BY score DESC, OrgCode) AS rank FROM scores
  QUALIFY rank <= 5)
SELECT CAST(t.rank AS INTEGER) AS rank, t.OrgCode, t.OrgName, CAST(t.score AS BIGINT) AS score,
       s.Period, CAST(s.EmergencySum AS BIGINT) AS EmergencySum
FROM top t JOIN series s ON s.OrgCode = t.OrgCode
"""

TOP_LONG_WAIT_TRENDS_SQL = """
WITH pos AS (SELECT * FROM monthly_facts WHERE Twelveplus > 0),
cohort AS (
  SELECT OrgCode FROM pos GROUP BY OrgCode
  HAVING count(DISTINCT Period) = (SELECT count(DISTINCT Period) FROM pos)),
scores AS (
  SELECT f.OrgCode, o.OrgName, max(f.Twelveplus) AS score
  FROM monthly_facts f JOIN org_register o ON o.OrgCode = f.OrgCode
  WHERE f.OrgCode IN (SELECT OrgCode FROM cohort)
  GROUP BY f.OrgCode, o.OrgName),
top AS (
  SELECT *, row_number() OVER (ORDER BY score DESC NULLS LAST, OrgCode) AS rank FROM scores
  QUALIFY rank <= 5)
SELECT CAST(t.rank AS INTEGER) AS rank, t.OrgCode, t.OrgName, CAST(t.score AS BIGINT) AS score,
       f.Period, f.Twelveplus
FROM top t JOIN monthly_facts f ON f.OrgCode = t.OrgCode
"""

ORG_LONG_WAIT_TREND_SQL = """
SELECT Period, Twelveplus FROM monthly_facts WHERE OrgCode = 'R00'
"""

ORG_EMERGENCY_TREND_SQL = """
SELECT Period, CAST(sum(coalesce(EmergencyType1, 0) + coalesce(EmergencyType2, 0)
                        + coalesce(EmergencyOther, 0)) AS BIGINT) AS EmergencySum
FROM monthly_facts WHERE OrgCode = 'R00' GROUP BY Period
"""
