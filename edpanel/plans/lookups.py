"""Checks of the codes analysts type before asking for one organisation's trend.

A typed text is valid only when it equals a stored OrgCode byte for byte.
Lookups of popular codes are skewed; they meet the organisation codes in a
join that adaptive execution broadcasts when the code table is small or
splits when a code is hot.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edpanel.functions.measures import emergency_total
from edpanel.operators.topk import top_n
from edpanel.schema import ENTITY, LONG_WAIT, PERIOD

LONG_WAIT_OPTION = 3
EMERGENCY_OPTION = 4


def _known_codes(orgs: DataFrame) -> DataFrame:
    return orgs.select(F.col(ENTITY).alias("code_text")).distinct()


def validate_codes(lookups: DataFrame, orgs: DataFrame) -> DataFrame:
    """Every lookup with ``is_valid``: true exactly when the text is a stored code."""
    known = _known_codes(orgs).withColumn("_known", F.lit(True))
    return (lookups.select("lookup_id", "code_text")
            .join(known, "code_text", "left")
            .select("lookup_id", "code_text",
                    F.coalesce(F.col("_known"), F.lit(False)).alias("is_valid")))


def invalid_lookup_codes(lookups: DataFrame, orgs: DataFrame) -> DataFrame:
    """Distinct typed texts that match no code, with a suggestion when exactly
    one code equals the text once trimmed of spaces and upper-cased."""
    invalid = (lookups.where(F.col("code_text").isNotNull())
               .join(_known_codes(orgs), "code_text", "left_anti")
               .groupBy("code_text").agg(F.count(F.lit(1)).alias("lookups")))
    folded = (orgs.groupBy(F.upper(F.col(ENTITY)).alias("_folded"))
              .agg(F.count(F.lit(1)).alias("_n"), F.min(ENTITY).alias("_code"))
              .where(F.col("_n") == 1))
    return (invalid.join(folded, F.upper(F.trim(F.col("code_text"))) == F.col("_folded"), "left")
            .select("code_text", "lookups", F.col("_code").alias("suggestion")))


def _without_one(text: str) -> Column:
    """The text itself and every text that is left when one of its characters is deleted."""
    places = F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text))).otherwise(F.array().cast("array<int>"))
    shorter = F.transform(places, lambda i: F.concat(F.substring(F.col(text), F.lit(1), i - 1), F.substring(F.col(text), i + 1, F.length(text))))
    return F.array_distinct(F.concat(F.array(text), shorter))


def misspelt_codes(lookups: DataFrame, orgs: DataFrame) -> DataFrame:
    """For each typed text that is no code, all codes within one inserted, deleted or replaced character.

    Outer spaces and the case of a-z are ignored.  Two texts that near share the text itself
    or one with a character less, so those are joined, and the pairs found are measured.
    Texts longer than any code by more than a character aren't taken apart.
    """
    def compared(text: Column) -> Column:
        return F.translate(F.trim(text), string.ascii_lowercase, string.ascii_uppercase)

    codes = orgs.select(ENTITY, compared(F.col(ENTITY)).alias("code")).where(F.col(ENTITY).isNotNull())
    longest = codes.agg(F.coalesce(F.max(F.length("code")), F.lit(0))).first()[0]
    invalid = (lookups.where(F.col("code_text").isNotNull()).groupBy("code_text").agg(F.count(F.lit(1)).alias("lookups"))
               .join(_known_codes(orgs), "code_text", "left_anti")
               .withColumn("typed", compared(F.col("code_text"))).where(F.length("typed") <= longest + 1))
    near = (invalid.withColumn("part", F.explode(_without_one("typed")))
            .join(codes.withColumn("part", F.explode(_without_one("code"))), "part")
            .select("code_text", ENTITY, F.levenshtein("typed", "code").alias("edits"), "lookups"))
    return near.where("edits <= 1").distinct()


def most_requested_codes(lookups: DataFrame, orgs: DataFrame, n: int = 10) -> DataFrame:
    """The n organisations asked for most often, split by trend type.

    Counts are partial aggregates, so a code asked for very often is reduced
    per task before the shuffle.
    """
    valid = lookups.join(_known_codes(orgs), "code_text", "left_semi")
    option = F.col("menu_option")
    counts = (valid.groupBy(F.col("code_text").alias(ENTITY))
              .agg(F.count(F.lit(1)).alias("lookups"),
                   F.count_if(option == LONG_WAIT_OPTION).alias("long_wait"),
                   F.count_if(option == EMERGENCY_OPTION).alias("emergency")))
    return (top_n(counts, n, "lookups")
            .select(F.col("rank").cast("int"), ENTITY, "lookups", "long_wait", "emergency"))


def answer_trend_requests(lookups: DataFrame, orgs: DataFrame, facts: DataFrame) -> DataFrame:
    """Every lookup with the long-wait or emergency series that it asks for.

    The series of each asked code is gathered once, however often it is asked for;
    its length is bounded by the calendar.  An invalid code or another
    option gets null lists, a valid code without facts empty ones.
    """
    point = F.struct(F.col(PERIOD).alias("period"), F.col(LONG_WAIT).alias("long_wait"), emergency_total().alias("emergency"))
    series = (facts.withColumnRenamed(ENTITY, "code_text")
              .join(lookups.select("code_text"), "code_text", "left_semi")
              .groupBy("code_text").agg(F.sort_array(F.collect_list(point)).alias("series")))
    asked = _known_codes(orgs).join(series, "code_text", "left").select(
        "code_text", F.coalesce("series", F.array().cast(series.schema["series"].dataType)).alias("series"))
    option = F.col("menu_option")
    answered = F.col("series").isNotNull() & option.isin(LONG_WAIT_OPTION, EMERGENCY_OPTION)
    counts = F.when(option == LONG_WAIT_OPTION, F.col("series.long_wait")).otherwise(F.col("series.emergency"))
    return (lookups.select("lookup_id", "code_text", "menu_option").join(asked, "code_text", "left")
            .select("lookup_id", F.col("series").isNotNull().alias("is_valid"),
                    F.when(answered, F.col("series.period")).alias("periods"), F.when(answered, counts).alias("counts")))


ANSWER_TREND_REQUESTS_SQL = """
WITH s AS (
  SELECT OrgCode, list(Period ORDER BY Period) AS periods, list(Twelveplus ORDER BY Period) AS waits,
         list(coalesce(EmergencyType1, 0) + coalesce(EmergencyType2, 0) + coalesce(EmergencyOther, 0)
              ORDER BY Period) AS emergencies
  FROM monthly_facts GROUP BY OrgCode),
v AS (SELECT *, coalesce(code_text IN (SELECT OrgCode FROM org_register WHERE OrgCode IS NOT NULL), false) AS is_valid
      FROM code_lookups)
SELECT lookup_id, is_valid,
       CASE WHEN is_valid AND menu_option IN (3, 4) THEN coalesce(periods, []) END AS periods,
       CASE WHEN is_valid AND menu_option = 3 THEN coalesce(waits, [])
            WHEN is_valid AND menu_option = 4 THEN coalesce(emergencies, []) END AS counts
FROM v LEFT JOIN s ON s.OrgCode = v.code_text
"""


VALIDATE_CODES_SQL = """
SELECT l.lookup_id, l.code_text,
       EXISTS (SELECT 1 FROM org_register o WHERE o.OrgCode = l.code_text) AS is_valid
FROM code_lookups l
"""

INVALID_LOOKUP_CODES_SQL = """
WITH inv AS (
  SELECT code_text, count(*) AS lookups FROM code_lookups l
  WHERE code_text IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM org_register o WHERE o.OrgCode = l.code_text)
  GROUP BY code_text),
folded AS (SELECT upper(OrgCode) AS f, min(OrgCode) AS code FROM org_register
           GROUP BY upper(OrgCode) HAVING count(*) = 1)
SELECT i.code_text, i.lookups, f.code AS suggestion
FROM inv i LEFT JOIN folded f ON f.f = upper(trim(i.code_text))
"""

MOST_REQUESTED_CODES_SQL = """
WITH c AS (
  SELECT code_text AS OrgCode, count(*) AS lookups,
         count(*) FILTER (WHERE menu_option = 3) AS long_wait,
         count(*) FILTER (WHERE menu_option = 4) AS emergency
  FROM code_lookups l
  WHERE EXISTS (SELECT 1 FROM org_register o WHERE o.OrgCode = l.code_text)
  GROUP BY code_text)
SELECT CAST(row_number() OVER (ORDER BY lookups DESC, OrgCode) AS INTEGER) AS rank,
       OrgCode, lookups, long_wait, emergency
FROM c QUALIFY rank <= 10
"""

MISSPELT_CODES_SQL = """
WITH invalid AS (
  SELECT code_text, count(*) AS lookups FROM code_lookups l
  WHERE NOT EXISTS (SELECT 1 FROM org_register o WHERE o.OrgCode = l.code_text) GROUP BY code_text),
pairs AS (
  SELECT code_text, OrgCode, lookups,
         levenshtein(translate(trim(code_text, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'),
                     translate(trim(OrgCode, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'))::INT AS edits
  FROM invalid, org_register)
SELECT code_text, OrgCode, edits, lookups FROM pairs WHERE edits <= 1
"""
