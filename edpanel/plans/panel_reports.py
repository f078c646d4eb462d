"""Reports over the stored fact panel and organisation dimension.

All of them are declarative aggregates, joins and windows.  Windows only
partition by organisation, whose series is bounded by the calendar; sums per
parent organisation are computed as partial aggregates and joined back, so a
parent holding a large share of the rows is never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edpanel.functions.measures import attendances, emergency_total, over_four_hours
from edpanel.functions.periods import month_index
from edpanel.operators.cohort import (
    always_positive_cohort,
    complete_cohort,
    cohort_history,
    period_count,
    period_ordinals,
    scored_complete_cohort,
    scored_positive_cohort,
)
from edpanel.operators.series import (
    collect_series_arrays,
    collect_series_map,
    series_by_entity,
    trailing_window,
    value_months_before,
)
from edpanel.operators.topk import top_n, top_n_per_group
from edpanel.schema import ENTITY, LONG_WAIT, MEASURES, PERIOD

__all__ = [
    "always_positive_cohort", "complete_cohort", "cohort_history",
    "period_count",
]


def _with_emergency_sum(facts: DataFrame) -> DataFrame:
    return facts.withColumn("EmergencySum", emergency_total())


def national_emergency_series(facts: DataFrame) -> DataFrame:
    """Total emergency admissions and reporting organisations per month."""
    return (facts.groupBy(PERIOD)
            .agg(F.sum(emergency_total()).alias("EmergencySum"),
                 F.count_distinct(ENTITY).alias("organisations")))


def emergency_total_by_org(facts: DataFrame) -> DataFrame:
    """All-time emergency total and number of rows of every organisation."""
    return (facts.groupBy(ENTITY)
            .agg(F.sum(emergency_total()).alias("total"),
                 F.count(F.lit(1)).alias("periods")))


def peak_long_wait_by_org(facts: DataFrame) -> DataFrame:
    """Highest Twelveplus of each organisation and the earliest month it occurred."""
    t = F.col(LONG_WAIT)
    order = F.when(t.isNotNull(), F.struct((t.cast("decimal(20,0)") * -1).alias("neg"),
                                           F.col(PERIOD).alias("p")))
    return (facts.groupBy(ENTITY)
            .agg(F.max(t).alias("peak"),
                 F.min_by(F.when(t.isNotNull(), F.col(PERIOD)), order).alias("peak_period")))


def emergency_series_maps(facts: DataFrame) -> DataFrame:
    """Each organisation's emergency series as a month-to-total map."""
    series = series_by_entity(facts, emergency_total(), "EmergencySum")
    return collect_series_map(series, "EmergencySum")


def long_wait_series_arrays(facts: DataFrame) -> DataFrame:
    """Each organisation's Twelveplus series as parallel month and value lists."""
    return collect_series_arrays(facts.select(ENTITY, PERIOD, LONG_WAIT), LONG_WAIT)


def reporting_completeness(facts: DataFrame) -> DataFrame:
    """Months reported and missed by each organisation out of the table's months."""
    total = period_count(facts)
    return (facts.groupBy(ENTITY)
            .agg(F.min(PERIOD).alias("first_period"), F.max(PERIOD).alias("last_period"),
                 F.count_distinct(PERIOD).alias("reported"))
            .withColumn("missing", (total - F.col("reported")).cast("bigint"))
            .withColumn("complete", F.col("missing") == 0))


def reporting_gaps(facts: DataFrame) -> DataFrame:
    """Months present in the table that an organisation skipped between its
    first and last report.

    Periods get their ordinal among the table's months; a gap lies between
    two consecutive reports whose ordinals differ by more than one, and is
    generated from that pair alone.
    """
    ordinals = period_ordinals(facts)
    rows = facts.select(ENTITY, PERIOD).distinct().join(F.broadcast(ordinals), PERIOD)
    w = Window.partitionBy(ENTITY).orderBy("ordinal")
    pairs = (rows.withColumn("next_ordinal", F.lead("ordinal").over(w))
             .where(F.col("next_ordinal") - F.col("ordinal") > 1))
    missing = pairs.select(ENTITY, F.explode(F.sequence(F.col("ordinal") + 1,
                                                        F.col("next_ordinal") - 1)).alias("ordinal"))
    return missing.join(F.broadcast(ordinals), "ordinal").select(ENTITY, PERIOD)


def orgs_reporting_by_period(facts: DataFrame) -> DataFrame:
    """Per month: organisations reporting, and those reporting for the first or last time."""
    spans = facts.groupBy(ENTITY).agg(F.min(PERIOD).alias("first"), F.max(PERIOD).alias("last"))
    firsts = spans.groupBy(F.col("first").alias(PERIOD)).agg(F.count(F.lit(1)).alias("first_time"))
    lasts = spans.groupBy(F.col("last").alias(PERIOD)).agg(F.count(F.lit(1)).alias("last_time"))
    reporting = facts.groupBy(PERIOD).agg(F.count_distinct(ENTITY).alias("reporting"))
    return (reporting.join(firsts, PERIOD, "left").join(lasts, PERIOD, "left")
            .select(PERIOD, "reporting",
                    F.coalesce("first_time", F.lit(0)).cast("bigint").alias("first_time"),
                    F.coalesce("last_time", F.lit(0)).cast("bigint").alias("last_time")))


def organisations_per_parent(orgs: DataFrame) -> DataFrame:
    """Organisations under each ParentOrg exactly as stored; null is its own group."""
    return orgs.groupBy("ParentOrg").agg(F.count_distinct(ENTITY).alias("organisations"))


# Organisation types by the first character of the code.
ORG_TYPES = {"R": "acute trust", "N": "specialist unit", "Y": "urgent care", "8": "independent"}


def org_type(code: Column) -> Column:
    """The organisation type a code's first character stands for, else ``other``."""
    first = F.substring(code, 1, 1)
    case = None
    for prefix, name in ORG_TYPES.items():
        case = (F.when(first == prefix, F.lit(name)) if case is None
                else case.when(first == prefix, F.lit(name)))
    return case.otherwise(F.lit("other"))


def emergency_by_org_type(facts: DataFrame) -> DataFrame:
    """Per month and organisation type: organisations reporting, attendances,
    emergency admissions and 12-hour waits (nulls counted as 0)."""
    return (facts.withColumn("org_type", org_type(F.col(ENTITY)))
            .groupBy(PERIOD, "org_type")
            .agg(F.count_distinct(ENTITY).alias("organisations"),
                 F.sum(attendances()).alias("attendances"),
                 F.sum(emergency_total()).alias("EmergencySum"),
                 F.sum(F.coalesce(F.col(LONG_WAIT), F.lit(0))).alias("Twelveplus")))


def _facts_with_parent(facts: DataFrame, orgs: DataFrame) -> DataFrame:
    return facts.join(orgs.select(ENTITY, "ParentOrg"), ENTITY)


def parent_emergency_trends(facts: DataFrame, orgs: DataFrame) -> DataFrame:
    """Monthly emergency admissions and organisations per parent organisation."""
    return (_facts_with_parent(facts, orgs)
            .groupBy("ParentOrg", PERIOD)
            .agg(F.sum(emergency_total()).alias("EmergencySum"),
                 F.count_distinct(ENTITY).alias("organisations")))


def emergency_share_of_parent(facts: DataFrame, orgs: DataFrame) -> DataFrame:
    """Each organisation-month's share of its parent's emergency admissions that month."""
    rows = _with_emergency_sum(_facts_with_parent(facts, orgs)).select(
        ENTITY, PERIOD, "ParentOrg", "EmergencySum")
    sums = (rows.groupBy("ParentOrg", PERIOD).agg(F.sum("EmergencySum").alias("parent_sum"))
            .withColumnsRenamed({"ParentOrg": "_parent", PERIOD: "_period"}))
    joined = rows.join(sums, F.col("ParentOrg").eqNullSafe(F.col("_parent"))
                       & (F.col(PERIOD) == F.col("_period")))
    return joined.select(
        ENTITY, PERIOD, "ParentOrg", "EmergencySum", "parent_sum",
        F.when(F.col("parent_sum") != 0,
               F.col("EmergencySum").cast("double") / F.col("parent_sum").cast("double"))
        .alias("share"))


def _emergency_scores(facts: DataFrame) -> DataFrame:
    return scored_complete_cohort(facts, F.sum(emergency_total()))


def _long_wait_scores(facts: DataFrame) -> DataFrame:
    return scored_positive_cohort(facts, F.max(LONG_WAIT))


def _top_by_parent(scores: DataFrame, orgs: DataFrame, n: int) -> DataFrame:
    members = scores.join(orgs.select(ENTITY, "ParentOrg", "OrgName"), ENTITY)
    return (top_n_per_group(members, n, ["ParentOrg"], "score")
            .select("ParentOrg", F.col("rank").cast("int"), ENTITY, "OrgName",
                    F.col("score").cast("bigint")))


def top_emergency_by_parent(facts: DataFrame, orgs: DataFrame, n: int = 3) -> DataFrame:
    """Within each parent, the n complete reporters with the highest emergency total."""
    return _top_by_parent(_emergency_scores(facts), orgs, n)


def top_long_wait_by_parent(facts: DataFrame, orgs: DataFrame, n: int = 3) -> DataFrame:
    """Within each parent, the n always-positive organisations with the highest peak."""
    return _top_by_parent(_long_wait_scores(facts), orgs, n)


def monthly_long_wait_leaders(facts: DataFrame, n: int = 3) -> DataFrame:
    """For each month, the n organisations with the most long waits (zeros rank too)."""
    rows = facts.where(F.col(LONG_WAIT).isNotNull()).select(PERIOD, ENTITY, LONG_WAIT)
    return (top_n_per_group(rows, n, [PERIOD], LONG_WAIT)
            .select(PERIOD, F.col("rank").cast("int"), ENTITY, LONG_WAIT))


def emergency_month_over_month(facts: DataFrame) -> DataFrame:
    """Change in each organisation's emergency admissions from the previous calendar month."""
    rows = _with_emergency_sum(facts).select(ENTITY, PERIOD, "EmergencySum")
    prev = value_months_before("EmergencySum", 1)
    return (rows.withColumn("prev_sum", prev)
            .withColumn("change", F.col("EmergencySum") - F.col("prev_sum")))


def rolling_emergency_average(facts: DataFrame, months: int = 3) -> DataFrame:
    """Mean emergency total over this and the two previous calendar months present."""
    rows = _with_emergency_sum(facts).select(ENTITY, PERIOD, "EmergencySum")
    w = trailing_window(months=months)
    return rows.select(ENTITY, PERIOD,
                       F.count(F.lit(1)).over(w).cast("int").alias("months"),
                       F.avg("EmergencySum").over(w).alias("avg3"))


def long_wait_year_over_year(facts: DataFrame) -> DataFrame:
    """Each organisation's long waits against the same month a year earlier."""
    rows = facts.select(ENTITY, PERIOD, LONG_WAIT)
    return (rows.withColumn("last_year", value_months_before(LONG_WAIT, 12))
            .withColumn("change", F.col(LONG_WAIT) - F.col("last_year")))


def four_hour_breach_rate(facts: DataFrame) -> DataFrame:
    """Share of each organisation-month's attendances that lasted over four hours."""
    rows = facts.select(ENTITY, PERIOD, attendances().alias("attendances"),
                        over_four_hours().alias("over_four"))
    return rows.withColumn(
        "breach_rate",
        F.when(F.col("attendances") > 0,
               F.col("over_four").cast("double") / F.col("attendances").cast("double")))


def long_wait_trend_slope(facts: DataFrame, min_points: int = 12) -> DataFrame:
    """Least-squares trend of each organisation's Twelveplus, in change per month."""
    x = month_index(F.col(PERIOD)).cast("double")
    y = F.col(LONG_WAIT).cast("double")
    return (facts.where(F.col(LONG_WAIT).isNotNull())
            .groupBy(ENTITY)
            .agg(F.count(F.lit(1)).alias("n"), F.avg(y).alias("mean"),
                 F.regr_slope(y, x).alias("slope"))
            .where(F.col("n") >= min_points))


def approx_emergency_quantiles(facts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of positive monthly emergency totals, per month.

    ``percentile_approx`` keeps a bounded quantile summary per group, merged
    across tasks; with ``accuracy`` the rank error is at most n / accuracy.
    """
    rows = _with_emergency_sum(facts).where(F.col("EmergencySum") > 0)
    q = F.percentile_approx("EmergencySum", [0.5, 0.9], accuracy)
    return (rows.groupBy(PERIOD)
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select(PERIOD, "n", F.col("q")[0].cast("bigint").alias("median"),
                    F.col("q")[1].cast("bigint").alias("p90")))


def approx_top_long_wait_orgs(facts: DataFrame, n: int = 20) -> DataFrame:
    """The n organisations with the most long waits over all months.

    Totals are exact: a partial sum per task followed by a merge costs the
    same as an approximate sketch and has no error.
    """
    totals = (facts.groupBy(ENTITY)
              .agg(F.sum(F.coalesce(F.col(LONG_WAIT), F.lit(0))).alias("total"))
              .where(F.col("total") > 0))
    return top_n(totals, n, "total").select(ENTITY, F.col("total").cast("bigint"))


def shared_organisation_names(orgs: DataFrame) -> DataFrame:
    """Names held by two or more codes, with the codes in ascending order."""
    return (orgs.where(F.col("OrgName").isNotNull())
            .groupBy("OrgName")
            .agg(F.sort_array(F.collect_set(ENTITY)).alias("codes"))
            .withColumn("n", F.size("codes").cast("bigint"))
            .where(F.col("n") >= 2))


_REAL_MONTH = r"^[0-9]{4}-(0[1-9]|1[0-2])$"


def store_integrity_check(facts: DataFrame, orgs: DataFrame) -> DataFrame:
    """Six checks of the stored tables' guarantees, each with its violation count.

    The row-level checks share one pass over the facts, whose single row is then
    stacked; key uniqueness and orphans are aggregates and an anti-join.
    """
    zero = F.lit(0).cast("bigint")
    nulls = sum((F.col(m).isNull().cast("bigint") for m in MEASURES), zero)
    negatives = sum((F.coalesce((F.col(m) < 0).cast("bigint"), zero) for m in MEASURES), zero)
    bad = ~F.coalesce(F.col(PERIOD).rlike(_REAL_MONTH) & (F.length(PERIOD) == 7), F.lit(False))
    row_checks = facts.agg(
        F.sum(bad.cast("bigint")).alias("bad_period"),
        F.sum(nulls).alias("null_measures"),
        F.sum(negatives).alias("negative_measures"))
    dup_keys = (facts.groupBy(PERIOD, ENTITY).count()
                .agg(F.sum(F.col("count") - 1).alias("duplicate_fact_keys")))
    orphans = (facts.select(ENTITY).join(orgs.select(ENTITY).distinct(), ENTITY, "left_anti")
               .agg(F.count(F.lit(1)).alias("orphan_facts")))
    dup_orgs = (orgs.groupBy(ENTITY).count()
                .agg(F.sum(F.col("count") - 1).alias("duplicate_org_codes")))

    def as_rows(counts: DataFrame) -> DataFrame:
        checks = [F.struct(F.lit(name).alias("check"), F.coalesce(F.col(name), zero).cast("bigint").alias("violations"))
                  for name in counts.columns]
        return counts.select(F.inline(F.array(*checks)))

    return as_rows(dup_keys).unionAll(as_rows(orphans)).unionAll(as_rows(row_checks)).unionAll(as_rows(dup_orgs))


def monthly_bulletin(facts: DataFrame, orgs: DataFrame) -> DataFrame:
    """Headline figures per month for the nation and for each parent organisation.

    Organisations that the register lacks count nationally only; those without
    a parent there form a group of their own.
    """
    sums = {"attendances": attendances(), "over_four": over_four_hours(), "EmergencySum": emergency_total(),
            "long_waits": F.coalesce(LONG_WAIT, F.lit(0))}
    by_org = facts.groupBy(PERIOD, ENTITY).agg(*[F.sum(c).alias(name) for name, c in sums.items()])

    def level(name: str, rows: DataFrame) -> DataFrame:
        return (rows.groupBy(PERIOD, "ParentOrg").agg(F.count(ENTITY).alias("organisations"), *[F.sum(c).alias(c) for c in sums])
                .withColumn("level", F.lit(name)))

    parents = orgs.select(ENTITY, "ParentOrg").distinct()
    months = level("national", by_org.withColumn("ParentOrg", F.lit(None).cast("string"))).unionByName(
        level("parent", by_org.join(parents, ENTITY)))
    year_ago = Window.partitionBy("level", "ParentOrg").orderBy(month_index(PERIOD)).rangeBetween(-12, -12)
    rate = F.when(F.col("attendances") > 0, F.col("over_four") / F.col("attendances"))
    return months.select("level", "ParentOrg", PERIOD, "organisations", "attendances", rate.alias("breach_rate"),
                         "EmergencySum", "long_waits", F.max("long_waits").over(year_ago).alias("long_waits_year_ago"))


# Reference SQL of each report, written for DuckDB over tables named like the
# sources; the tests compare every report with it.

_EMERGENCY_SUM = ("(coalesce(EmergencyType1, 0) + coalesce(EmergencyType2, 0)"
                  " + coalesce(EmergencyOther, 0))")

COMPLETE_COHORT_SQL = """
SELECT OrgCode, count(DISTINCT Period) AS periods FROM monthly_facts GROUP BY OrgCode
HAVING count(DISTINCT Period) = (SELECT count(DISTINCT Period) FROM monthly_facts)
"""

ALWAYS_POSITIVE_COHORT_SQL = """
WITH pos AS (SELECT * FROM monthly_facts WHERE Twelveplus > 0)
SELECT OrgCode, count(DISTINCT Period) AS positive_periods FROM pos GROUP BY OrgCode
HAVING count(DISTINCT Period) = (SELECT count(DISTINCT Period) FROM pos)
"""

COHORT_HISTORY_SQL = """
WITH periods AS (SELECT DISTINCT Period FROM monthly_facts),
members AS (
  SELECT p.Period, f.OrgCode
  FROM periods p JOIN monthly_facts f ON f.Period <= p.Period
  GROUP BY p.Period, f.OrgCode
  HAVING count(DISTINCT f.Period) = (SELECT count(*) FROM periods q WHERE q.Period <= p.Period)),
sizes AS (
  SELECT p.Period, count(m.OrgCode) AS cohort
  FROM periods p LEFT JOIN members m ON m.Period = p.Period GROUP BY p.Period)
SELECT Period, cohort,
       coalesce(lag(cohort) OVER (ORDER BY Period) - cohort, 0) AS dropped
FROM sizes
"""

NATIONAL_EMERGENCY_SERIES_SQL = f"""
SELECT Period, CAST(sum({_EMERGENCY_SUM}) AS BIGINT) AS EmergencySum,
       count(DISTINCT OrgCode) AS organisations
FROM monthly_facts GROUP BY Period
"""

EMERGENCY_TOTAL_BY_ORG_SQL = f"""
SELECT OrgCode, CAST(sum({_EMERGENCY_SUM}) AS BIGINT) AS total, count(*) AS periods
FROM monthly_facts GROUP BY OrgCode
"""

PEAK_LONG_WAIT_BY_ORG_SQL = """
WITH p AS (SELECT OrgCode, max(Twelveplus) AS peak FROM monthly_facts GROUP BY OrgCode)
SELECT p.OrgCode, p.peak,
       (SELECT min(f.Period) FROM monthly_facts f
        WHERE f.OrgCode = p.OrgCode AND f.Twelveplus = p.peak) AS peak_period
FROM p
"""

EMERGENCY_SERIES_MAPS_SQL = f"""
WITH s AS (SELECT OrgCode, Period, CAST(sum({_EMERGENCY_SUM}) AS BIGINT) AS v
           FROM monthly_facts GROUP BY OrgCode, Period)
SELECT OrgCode, map_from_entries(list(struct_pack(k := Period, v := v) ORDER BY Period)) AS series
FROM s GROUP BY OrgCode
"""

LONG_WAIT_SERIES_ARRAYS_SQL = """
SELECT OrgCode, list(Period ORDER BY Period) AS periods,
       list(Twelveplus ORDER BY Period) AS "values"
FROM monthly_facts GROUP BY OrgCode
"""

REPORTING_COMPLETENESS_SQL = """
WITH t AS (SELECT count(DISTINCT Period) AS n FROM monthly_facts)
SELECT OrgCode, min(Period) AS first_period, max(Period) AS last_period,
       count(DISTINCT Period) AS reported,
       (SELECT n FROM t) - count(DISTINCT Period) AS missing,
       (SELECT n FROM t) = count(DISTINCT Period) AS complete
FROM monthly_facts GROUP BY OrgCode
"""

REPORTING_GAPS_SQL = """
WITH spans AS (SELECT OrgCode, min(Period) AS lo, max(Period) AS hi
               FROM monthly_facts GROUP BY OrgCode),
periods AS (SELECT DISTINCT Period FROM monthly_facts)
SELECT s.OrgCode, p.Period
FROM spans s JOIN periods p ON p.Period > s.lo AND p.Period < s.hi
WHERE NOT EXISTS (SELECT 1 FROM monthly_facts f
                  WHERE f.OrgCode = s.OrgCode AND f.Period = p.Period)
"""

ORGS_REPORTING_BY_PERIOD_SQL = """
WITH spans AS (SELECT OrgCode, min(Period) AS lo, max(Period) AS hi
               FROM monthly_facts GROUP BY OrgCode)
SELECT f.Period, count(DISTINCT f.OrgCode) AS reporting,
       (SELECT count(*) FROM spans s WHERE s.lo = f.Period) AS first_time,
       (SELECT count(*) FROM spans s WHERE s.hi = f.Period) AS last_time
FROM monthly_facts f GROUP BY f.Period
"""

ORGANISATIONS_PER_PARENT_SQL = """
SELECT ParentOrg, count(DISTINCT OrgCode) AS organisations FROM org_register GROUP BY ParentOrg
"""

PARENT_EMERGENCY_TRENDS_SQL = f"""
SELECT o.ParentOrg, f.Period, CAST(sum({_EMERGENCY_SUM}) AS BIGINT) AS EmergencySum,
       count(DISTINCT f.OrgCode) AS organisations
FROM monthly_facts f JOIN org_register o ON o.OrgCode = f.OrgCode
GROUP BY o.ParentOrg, f.Period
"""

EMERGENCY_SHARE_OF_PARENT_SQL = f"""
WITH r AS (
  SELECT f.OrgCode, f.Period, o.ParentOrg, CAST({_EMERGENCY_SUM} AS BIGINT) AS EmergencySum
  FROM monthly_facts f JOIN org_register o ON o.OrgCode = f.OrgCode),
w AS (SELECT *, CAST(sum(EmergencySum) OVER (PARTITION BY ParentOrg, Period) AS BIGINT)
               AS parent_sum FROM r)
SELECT OrgCode, Period, ParentOrg, EmergencySum, parent_sum,
       CASE WHEN parent_sum <> 0 THEN EmergencySum / parent_sum END AS share
FROM w
"""

TOP_EMERGENCY_BY_PARENT_SQL = f"""
WITH cohort AS (
  SELECT OrgCode FROM monthly_facts GROUP BY OrgCode
  HAVING count(DISTINCT Period) = (SELECT count(DISTINCT Period) FROM monthly_facts)),
scores AS (
  SELECT f.OrgCode, CAST(sum({_EMERGENCY_SUM}) AS BIGINT) AS score FROM monthly_facts f
  WHERE f.OrgCode IN (SELECT OrgCode FROM cohort) GROUP BY f.OrgCode)
SELECT o.ParentOrg, CAST(row_number() OVER (PARTITION BY o.ParentOrg
                          ORDER BY s.score DESC, s.OrgCode) AS INTEGER) AS rank,
       s.OrgCode, o.OrgName, s.score
FROM scores s JOIN org_register o ON o.OrgCode = s.OrgCode
QUALIFY rank <= 3
"""

TOP_LONG_WAIT_BY_PARENT_SQL = """
WITH pos AS (SELECT * FROM monthly_facts WHERE Twelveplus > 0),
cohort AS (
  SELECT OrgCode FROM pos GROUP BY OrgCode
  HAVING count(DISTINCT Period) = (SELECT count(DISTINCT Period) FROM pos)),
scores AS (
  SELECT f.OrgCode, max(f.Twelveplus) AS score FROM monthly_facts f
  WHERE f.OrgCode IN (SELECT OrgCode FROM cohort) GROUP BY f.OrgCode)
SELECT o.ParentOrg, CAST(row_number() OVER (PARTITION BY o.ParentOrg
                          ORDER BY s.score DESC NULLS LAST, s.OrgCode) AS INTEGER) AS rank,
       s.OrgCode, o.OrgName, s.score
FROM scores s JOIN org_register o ON o.OrgCode = s.OrgCode
QUALIFY rank <= 3
"""

MONTHLY_LONG_WAIT_LEADERS_SQL = """
SELECT Period, CAST(row_number() OVER (PARTITION BY Period
                     ORDER BY Twelveplus DESC, OrgCode) AS INTEGER) AS rank,
       OrgCode, Twelveplus
FROM monthly_facts WHERE Twelveplus IS NOT NULL
QUALIFY rank <= 3
"""

_MONTH_OFFSET = "(CAST(substr({p}, 1, 4) AS INTEGER) * 12 + CAST(substr({p}, 6, 2) AS INTEGER))"

EMERGENCY_MONTH_OVER_MONTH_SQL = f"""
WITH r AS (SELECT OrgCode, Period, CAST({_EMERGENCY_SUM} AS BIGINT) AS EmergencySum,
                  {_MONTH_OFFSET.format(p='Period')} AS m FROM monthly_facts)
SELECT a.OrgCode, a.Period, a.EmergencySum, b.EmergencySum AS prev_sum,
       a.EmergencySum - b.EmergencySum AS change
FROM r a LEFT JOIN r b ON b.OrgCode = a.OrgCode AND b.m = a.m - 1
"""

ROLLING_EMERGENCY_AVERAGE_SQL = f"""
WITH r AS (SELECT OrgCode, Period, CAST({_EMERGENCY_SUM} AS BIGINT) AS EmergencySum,
                  {_MONTH_OFFSET.format(p='Period')} AS m FROM monthly_facts)
SELECT a.OrgCode, a.Period, CAST(count(*) AS INTEGER) AS months,
       avg(b.EmergencySum) AS avg3
FROM r a JOIN r b ON b.OrgCode = a.OrgCode AND b.m BETWEEN a.m - 2 AND a.m
GROUP BY a.OrgCode, a.Period
"""

LONG_WAIT_YEAR_OVER_YEAR_SQL = f"""
WITH r AS (SELECT OrgCode, Period, Twelveplus, {_MONTH_OFFSET.format(p='Period')} AS m
           FROM monthly_facts)
SELECT a.OrgCode, a.Period, a.Twelveplus, b.Twelveplus AS last_year,
       a.Twelveplus - b.Twelveplus AS change
FROM r a LEFT JOIN r b ON b.OrgCode = a.OrgCode AND b.m = a.m - 12
"""

FOUR_HOUR_BREACH_RATE_SQL = """
WITH r AS (
  SELECT OrgCode, Period,
         CAST(coalesce(AttType1, 0) + coalesce(AttType2, 0) + coalesce(AttOther, 0) AS BIGINT)
           AS attendances,
         CAST(coalesce(AttOver4Type1, 0) + coalesce(AttOver4Type2, 0)
              + coalesce(AttOver4Other, 0) AS BIGINT) AS over_four
  FROM monthly_facts)
SELECT *, CASE WHEN attendances > 0 THEN over_four / attendances END AS breach_rate FROM r
"""

LONG_WAIT_TREND_SLOPE_SQL = f"""
WITH r AS (SELECT OrgCode, CAST(Twelveplus AS DOUBLE) AS y,
                  CAST({_MONTH_OFFSET.format(p='Period')} - (2020 * 12 + 8) AS DOUBLE) AS x
           FROM monthly_facts WHERE Twelveplus IS NOT NULL)
SELECT OrgCode, count(*) AS n, avg(y) AS mean, regr_slope(y, x) AS slope
FROM r GROUP BY OrgCode HAVING count(*) >= 12
"""

APPROX_EMERGENCY_QUANTILES_SQL = f"""
WITH r AS (SELECT Period, CAST({_EMERGENCY_SUM} AS BIGINT) AS v FROM monthly_facts),
p AS (SELECT Period, v, row_number() OVER (PARTITION BY Period ORDER BY v) AS pos,
             count(*) OVER (PARTITION BY Period) AS n
      FROM r WHERE v > 0)
SELECT Period, n,
       max(CASE WHEN pos = CAST(ceil(0.5 * n) AS BIGINT) THEN v END) AS median,
       max(CASE WHEN pos = CAST(ceil(0.9 * n) AS BIGINT) THEN v END) AS p90
FROM p GROUP BY Period, n
"""

APPROX_TOP_LONG_WAIT_ORGS_SQL = """
WITH t AS (SELECT OrgCode, CAST(sum(coalesce(Twelveplus, 0)) AS BIGINT) AS total
           FROM monthly_facts GROUP BY OrgCode HAVING sum(coalesce(Twelveplus, 0)) > 0)
SELECT OrgCode, total FROM t ORDER BY total DESC, OrgCode LIMIT 20
"""

SHARED_ORGANISATION_NAMES_SQL = """
SELECT OrgName, list(DISTINCT OrgCode ORDER BY OrgCode) AS codes,
       count(DISTINCT OrgCode) AS n
FROM org_register WHERE OrgName IS NOT NULL GROUP BY OrgName
HAVING count(DISTINCT OrgCode) >= 2
"""


STORE_INTEGRITY_CHECK_SQL = """
SELECT 'duplicate_fact_keys' AS "check",
       CAST((SELECT count(*) FROM monthly_facts)
            - (SELECT count(*) FROM (SELECT DISTINCT Period, OrgCode FROM monthly_facts))
            AS BIGINT) AS violations
UNION ALL
SELECT 'orphan_facts', CAST(count(*) AS BIGINT) FROM monthly_facts f
WHERE NOT EXISTS (SELECT 1 FROM org_register o WHERE o.OrgCode = f.OrgCode)
UNION ALL
SELECT 'bad_period', CAST(count(*) AS BIGINT) FROM monthly_facts
WHERE NOT coalesce(regexp_full_match(Period, '[0-9]{4}-(0[1-9]|1[0-2])'), false)
UNION ALL
SELECT 'duplicate_org_codes',
       CAST((SELECT count(*) FROM org_register)
            - (SELECT count(DISTINCT OrgCode) FROM org_register) AS BIGINT)
UNION ALL
SELECT 'null_measures', CAST(sum(""" + " + ".join(
    f"CAST({m} IS NULL AS INTEGER)" for m in MEASURES) + """) AS BIGINT) FROM monthly_facts
UNION ALL
SELECT 'negative_measures', CAST(coalesce(sum(""" + " + ".join(
    f"coalesce(CAST({m} < 0 AS INTEGER), 0)" for m in MEASURES) + """), 0) AS BIGINT)
FROM monthly_facts
"""

EMERGENCY_BY_ORG_TYPE_SQL = f"""
SELECT Period,
       CASE left(OrgCode, 1) WHEN 'R' THEN 'acute trust' WHEN 'N' THEN 'specialist unit'
            WHEN 'Y' THEN 'urgent care' WHEN '8' THEN 'independent' ELSE 'other' END AS org_type,
       count(DISTINCT OrgCode) AS organisations,
       CAST(sum(coalesce(AttType1, 0) + coalesce(AttType2, 0) + coalesce(AttOther, 0)) AS BIGINT)
         AS attendances,
       CAST(sum({_EMERGENCY_SUM}) AS BIGINT) AS EmergencySum,
       CAST(sum(coalesce(Twelveplus, 0)) AS BIGINT) AS Twelveplus
FROM monthly_facts GROUP BY ALL
"""

MONTHLY_BULLETIN_SQL = f"""
WITH rows AS (
  SELECT 'national' AS level, NULL AS ParentOrg, * FROM monthly_facts
  UNION ALL BY NAME
  SELECT 'parent' AS level, p.ParentOrg, f.* FROM monthly_facts f
  JOIN (SELECT DISTINCT OrgCode, ParentOrg FROM org_register) p ON p.OrgCode = f.OrgCode),
m AS (
  SELECT level, ParentOrg, Period, count(DISTINCT OrgCode) AS organisations,
         sum(coalesce(AttType1, 0) + coalesce(AttType2, 0) + coalesce(AttOther, 0)) AS attendances,
         sum(coalesce(AttOver4Type1, 0) + coalesce(AttOver4Type2, 0) + coalesce(AttOver4Other, 0)) AS over_four,
         sum({_EMERGENCY_SUM}) AS EmergencySum, sum(coalesce(Twelveplus, 0)) AS long_waits
  FROM rows GROUP BY ALL)
SELECT a.level, a.ParentOrg, a.Period, a.organisations, a.attendances,
       CASE WHEN a.attendances > 0 THEN a.over_four / a.attendances END AS breach_rate,
       a.EmergencySum, a.long_waits, b.long_waits AS long_waits_year_ago
FROM m a LEFT JOIN m b ON b.level = a.level AND b.ParentOrg IS NOT DISTINCT FROM a.ParentOrg
  AND CAST(left(b.Period, 4) AS INT) + 1 = CAST(left(a.Period, 4) AS INT) AND right(b.Period, 2) = right(a.Period, 2)
"""
