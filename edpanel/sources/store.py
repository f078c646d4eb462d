"""The stored tables: organisation dimension, fact panel, quarantine and code list.

A store is a folder of path-based Parquet tables, so any cluster that can
reach the folder can use it without a metastore.  The fact table is laid out
by ``Period``; within a month, files are range-partitioned and sorted by
``OrgCode`` so that a filter on one organisation skips most row groups.

Appends are plain Parquet appends and each job commits atomically.  The
refresh keeps the tables consistent by ordering its appends (organisations
before facts) and by anti-joining against what is stored, so a rerun after a
stop adds nothing twice.  It assumes one writer at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from edpanel.schema import (
    FACT_COLUMNS,
    FACT_SCHEMA,
    ORGANISATION_COLUMNS,
    ORGANISATION_SCHEMA,
    REJECT_SCHEMA,
)


@dataclass(frozen=True)
class PanelStore:
    root: str

    @property
    def organisation_path(self) -> str:
        return f"{self.root}/org_register"

    @property
    def fact_path(self) -> str:
        return f"{self.root}/monthly_facts"

    @property
    def reject_path(self) -> str:
        return f"{self.root}/rejects"

    @property
    def code_list_path(self) -> str:
        return f"{self.root}/code_list"

    def create(self, spark: SparkSession) -> "PanelStore":
        """Create the three tables empty unless they already exist."""
        empty = spark.createDataFrame([], ORGANISATION_SCHEMA)
        empty.write.mode("ignore").parquet(self.organisation_path)
        spark.createDataFrame([], FACT_SCHEMA).write.mode("ignore") \
            .partitionBy("Period").parquet(self.fact_path)
        spark.createDataFrame([], REJECT_SCHEMA).write.mode("ignore").parquet(self.reject_path)
        return self

    def organisations(self, spark: SparkSession) -> DataFrame:
        return (spark.read.schema(ORGANISATION_SCHEMA).parquet(self.organisation_path)
                .select(*ORGANISATION_COLUMNS))

    def facts(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(FACT_SCHEMA).parquet(self.fact_path).select(*FACT_COLUMNS)

    def rejects(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(REJECT_SCHEMA).parquet(self.reject_path)

    def append_organisations(self, rows: DataFrame) -> None:
        (rows.select(*ORGANISATION_COLUMNS)
         .write.mode("append").parquet(self.organisation_path))

    def append_facts(self, rows: DataFrame) -> None:
        write_facts(rows, self.fact_path, "append")

    def append_rejects(self, rows: DataFrame) -> None:
        rows.select(*REJECT_SCHEMA.fieldNames()).write.mode("append").parquet(self.reject_path)

    def seed(self, organisations: DataFrame, facts: DataFrame) -> "PanelStore":
        """Start the store from existing tables (for example a previous export)."""
        organisations.select(*ORGANISATION_COLUMNS).write.mode("overwrite") \
            .parquet(self.organisation_path)
        write_facts(facts, self.fact_path, "overwrite")
        return self


def write_facts(rows: DataFrame, path: str, mode: str) -> None:
    """Write fact rows laid out by Period and sorted by OrgCode within it.

    Overwriting replaces all months, whatever the session's overwrite mode.
    The rebalance hint lets adaptive execution size the write tasks from the
    actual data: small months are coalesced into few files and a month
    holding many rows is split over several tasks.
    """
    (rows.select(*FACT_COLUMNS)
     .hint("rebalance", "Period")
     .sortWithinPartitions("Period", "OrgCode")
     .write.mode(mode).option("partitionOverwriteMode", "static").partitionBy("Period").parquet(path))
