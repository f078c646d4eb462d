"""The release calendar and the manifest of release addresses.

Data months run from ``start`` through the month before ``as_of`` (a release
is published the month after its data month).  A release for month M lives
at ``{base}/{yyyy}/{MM}/Monthly-AE-{Month}-{year}.csv`` where the folder is
the month after M.  Both are computed by Spark from two parameters; the
calendar has one row per month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edpanel.functions.periods import month_name, publication_folder

FIRST_DATA_MONTH = "2020-08"


def month_calendar(spark: SparkSession, start: str = FIRST_DATA_MONTH,
                   as_of: str | None = None) -> DataFrame:
    """One row per data month: ``month`` (DATE, first day) and ``data_month``.

    ``as_of`` is a ``yyyy-MM-dd`` date (default: today).  When the start
    lies after the last month the calendar is empty.
    """
    first = F.to_date(F.lit(f"{start}-01"))
    today = F.to_date(F.lit(as_of)) if as_of else F.current_date()
    last = F.add_months(F.trunc(today, "MM"), -1)
    months = F.when(first <= last, F.sequence(first, last, F.expr("INTERVAL 1 MONTH")))
    return (spark.range(1)
            .select(F.explode(F.coalesce(months, F.array().cast("array<date>"))).alias("month"))
            .select("month", F.date_format("month", "yyyy-MM").alias("data_month")))


def release_manifest(calendar: DataFrame, base_url: str) -> DataFrame:
    """Add ``url``, the address of each data month's release file."""
    base = base_url.rstrip("/")
    file_name = F.concat(F.lit("Monthly-AE-"), month_name("month"), F.lit("-"),
                         F.date_format("month", "yyyy"), F.lit(".csv"))
    return calendar.select(
        "data_month",
        F.concat(F.lit(base + "/"), publication_folder("month"), F.lit("/"), file_name).alias("url"),
        file_name.alias("file_name"))
