"""Reading the source tables of a reporting folder.

A folder holds one Parquet table per name: ``release_lines``,
``org_register``, ``monthly_facts``, ``fetch_log`` and ``code_lookups``.
Readers select only the columns a job needs, so Parquet scans prune columns
and take pushed-down filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edpanel.schema import FACT_COLUMNS, ORGANISATION_COLUMNS

RELEASE_LINES = "release_lines"
ORG_REGISTER = "org_register"
MONTHLY_FACTS = "monthly_facts"
FETCH_LOG = "fetch_log"
CODE_LOOKUPS = "code_lookups"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def release_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw release lines: file_name, line_no, received_at, raw_text."""
    return read_table(spark, folder, RELEASE_LINES).select(
        "file_name", F.col("line_no").cast("bigint").alias("line_no"),
        "received_at", "raw_text")


def org_register(spark: SparkSession, folder: str) -> DataFrame:
    """The stored organisation dimension."""
    return read_table(spark, folder, ORG_REGISTER).select(*ORGANISATION_COLUMNS)


def monthly_facts(spark: SparkSession, folder: str) -> DataFrame:
    """The stored fact panel, one row per (Period, OrgCode)."""
    return read_table(spark, folder, MONTHLY_FACTS).select(*FACT_COLUMNS)


def fetch_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, FETCH_LOG)


def code_lookups(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, CODE_LOOKUPS)
