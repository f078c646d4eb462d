"""Reports on downloading the monthly releases: what was tried and what is missing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edpanel.functions.periods import file_month
from edpanel.schema import PERIOD


def fetch_outcomes(attempts: DataFrame) -> DataFrame:
    """Per release address: tries, runs, failures, first success and latest outcome.

    The latest attempt is taken with ``max_by`` over (requested_at,
    attempt_id), a partial aggregate, so an address tried very often is
    reduced per task.
    """
    ok = F.col("status") == 200
    latest = F.max_by(F.col("status"), F.struct("requested_at", "attempt_id"))
    return (attempts.groupBy("url")
            .agg(F.count(F.lit(1)).alias("attempts"),
                 F.count_distinct("run_id").alias("runs"),
                 F.count_if(~F.coalesce(ok, F.lit(False))).alias("failures"),
                 F.min(F.when(ok, F.col("requested_at"))).alias("first_ok_at"),
                 latest.alias("last_status"))
            .select("url", file_month(F.regexp_extract("url", r"[^/]*$", 0)).alias("data_month"),
                    "attempts", "runs", "failures", "first_ok_at",
                    F.col("last_status").cast("int")))


def unfetched_months(calendar: DataFrame, facts: DataFrame) -> DataFrame:
    """Calendar months for which the fact table holds no row yet."""
    held = facts.select(F.col(PERIOD).alias("data_month")).distinct()
    return calendar.select("data_month").join(held, "data_month", "left_anti")


_FILE_MONTH_OF_URL = (
    "CASE WHEN list_position(['JANUARY','FEBRUARY','MARCH','APRIL','MAY','JUNE','JULY',"
    "'AUGUST','SEPTEMBER','OCTOBER','NOVEMBER','DECEMBER'], upper(regexp_extract(url, "
    "'Monthly-AE-([A-Za-z]+)-([0-9]{4})', 1))) > 0 THEN regexp_extract(url, "
    "'Monthly-AE-([A-Za-z]+)-([0-9]{4})', 2) || '-' || lpad(CAST(list_position(['JANUARY',"
    "'FEBRUARY','MARCH','APRIL','MAY','JUNE','JULY','AUGUST','SEPTEMBER','OCTOBER','NOVEMBER',"
    "'DECEMBER'], upper(regexp_extract(url, 'Monthly-AE-([A-Za-z]+)-([0-9]{4})', 1))) AS VARCHAR),"
    " 2, '0') END")

FETCH_OUTCOMES_SQL = f"""
SELECT url, {_FILE_MONTH_OF_URL} AS data_month, count(*) AS attempts,
       count(DISTINCT run_id) AS runs,
       count(*) FILTER (WHERE status IS NULL OR status <> 200) AS failures,
       min(requested_at) FILTER (WHERE status = 200) AS first_ok_at,
       arg_max_null(status, (requested_at, attempt_id)) AS last_status
FROM fetch_log GROUP BY url
"""

UNFETCHED_MONTHS_SQL = """
WITH cal AS (
  SELECT strftime(m, '%Y-%m') AS data_month
  FROM generate_series(DATE '2020-08-01', DATE '2026-12-01', INTERVAL 1 MONTH) t(m))
SELECT data_month FROM cal
WHERE data_month NOT IN (SELECT DISTINCT Period FROM monthly_facts)
"""
