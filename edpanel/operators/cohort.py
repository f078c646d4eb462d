"""Cohorts by relational division: entities present in every period.

"Every period" means the periods present in the data, not the calendar.
The number of periods is a scalar subquery, evaluated once and compared as a
literal, so no cross join is planned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edpanel.schema import ENTITY, LONG_WAIT, PERIOD


def period_count(facts: DataFrame, period: str = PERIOD):
    """Number of distinct periods in ``facts`` as a scalar-subquery Column."""
    return facts.agg(F.count_distinct(F.col(period)).alias("n")).scalar()


def complete_cohort(facts: DataFrame, entity: str = ENTITY, period: str = PERIOD,
                    count_name: str = "periods") -> DataFrame:
    """Entities with a row in every distinct period of ``facts``."""
    per_entity = (facts.groupBy(entity)
                  .agg(F.count_distinct(F.col(period)).alias(count_name)))
    return per_entity.where(F.col(count_name) == period_count(facts, period))


def positive_rows(facts: DataFrame, measure: str = LONG_WAIT) -> DataFrame:
    """Rows whose measure is above zero; zero and null are not positive."""
    return facts.where(F.col(measure) > 0)


def always_positive_cohort(facts: DataFrame, measure: str = LONG_WAIT,
                           entity: str = ENTITY, period: str = PERIOD) -> DataFrame:
    """Entities positive in every period in which any entity is positive.

    A period in which everyone reports zero or null excludes nobody; with no
    positive period there are no rows.
    """
    return complete_cohort(positive_rows(facts, measure), entity, period,
                           count_name="positive_periods")


def scored_complete_cohort(facts: DataFrame, score: Column, entity: str = ENTITY,
                           period: str = PERIOD) -> DataFrame:
    """Complete-cohort members with ``score``, an aggregate over their rows.

    Cohort membership and score come from one aggregate per entity, so the
    facts are read and shuffled once.
    """
    per_entity = (facts.groupBy(entity)
                  .agg(F.count_distinct(F.col(period)).alias("_periods"), score.alias("score")))
    return (per_entity.where(F.col("_periods") == period_count(facts, period))
            .select(entity, "score"))


def scored_positive_cohort(facts: DataFrame, score: Column, measure: str = LONG_WAIT,
                           entity: str = ENTITY, period: str = PERIOD) -> DataFrame:
    """Always-positive cohort members with ``score``, an aggregate over all their rows
    (zero and null months included), computed in one aggregate per entity."""
    positive_period = F.when(F.col(measure) > 0, F.col(period))
    per_entity = (facts.groupBy(entity)
                  .agg(F.count_distinct(positive_period).alias("_positive"),
                       score.alias("score")))
    months = positive_rows(facts, measure).agg(F.count_distinct(F.col(period))).scalar()
    return (per_entity.where((F.col("_positive") == months) & (F.col("_positive") > 0))
            .select(entity, "score"))


def period_ordinals(facts: DataFrame, period: str = PERIOD) -> DataFrame:
    """Distinct periods with their 1-based position in ascending order.

    The result has one row per month present, so it is bounded by the
    calendar and safe to broadcast.
    """
    periods = facts.select(period).distinct()
    return periods.withColumn("ordinal", F.row_number().over(Window.orderBy(period)))


def cohort_history(facts: DataFrame, entity: str = ENTITY, period: str = PERIOD) -> DataFrame:
    """Size of the every-period cohort as periods are added in order.

    An entity is a member at period j exactly when it has rows in periods
    1..j, so each entity only needs the length of its unbroken run from the
    first period.  ``dropped`` at j counts the entities whose run ends at j-1.
    """
    ordinals = period_ordinals(facts, period)
    rows = (facts.select(entity, period).distinct()
            .join(F.broadcast(ordinals), period))
    w = Window.partitionBy(entity).orderBy("ordinal")
    runs = (rows.withColumn("rn", F.row_number().over(w))
            .groupBy(entity)
            .agg(F.max(F.when(F.col("ordinal") == F.col("rn"), F.col("rn"))).alias("run")))
    run_counts = (runs.where(F.col("run").isNotNull())
                  .groupBy("run").agg(F.count(F.lit(1)).alias("ending")))
    per_period = ordinals.join(F.broadcast(run_counts),
                               ordinals["ordinal"] == run_counts["run"], "left")
    later = Window.orderBy(F.col("ordinal").desc()).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.orderBy("ordinal")
    ending = F.coalesce(F.col("ending"), F.lit(0))
    return (per_period
            .withColumn("cohort", F.sum(ending).over(later).cast("bigint"))
            .withColumn("dropped", F.coalesce(F.lag(ending, 1).over(earlier), F.lit(0)).cast("bigint"))
            .select(period, "cohort", "dropped"))
