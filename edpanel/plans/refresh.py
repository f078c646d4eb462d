"""The monthly refresh: merge release lines into the stored tables.

For each new organisation code the parent and name of its earliest accepted
line are kept; for each new (Period, OrgCode) the measures of its earliest
accepted line.  Arrival order is (received_at, file_name, line_no).  Stored
rows beat every line, so later copies and revisions are ignored, and a key
already stored is never touched again.

One refresh runs these steps:

1. create the stored tables if absent;
2. validate the lines once and write the result to a staging table in the
   shared work folder, so every later step reads the same rows;
3. append rejected lines to the quarantine (anti-joined on
   (file_name, line_no), so a rerun adds none twice);
4. append new organisations (first-seen per code, anti-joined on OrgCode);
5. append new facts (first-seen per key, anti-joined on (Period, OrgCode)
   against only the stored months the batch touches);
6. export the code list.

Both first-seen selections are partial aggregates, so a code or key holding
a large share of the lines is reduced inside each task before any shuffle.
Loading lines in several batches in arrival order gives the same tables as
one batch, and refreshing again with the same lines changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edpanel.operators.first_seen import first_seen
from edpanel.operators.parse import ACCEPTED, REJECTED, classify_lines, typed_fields
from edpanel.plans.release_audits import CLASSIFIED_LINES_SQL as _CLASSIFIED_LINES_SQL
from edpanel.schema import ENTITY, MEASURES, PERIOD
from edpanel.session import new_work_dir
from edpanel.sources.code_list import export_code_list
from edpanel.sources.store import PanelStore

_KEY = [PERIOD, ENTITY]


def validated_lines(lines: DataFrame) -> DataFrame:
    """Accepted and rejected lines with their typed fields, ``reason`` and
    (for rejects only) ``raw_text``; skipped lines are dropped."""
    classified = classify_lines(lines).where(F.col("outcome").isin(ACCEPTED, REJECTED))
    return typed_fields(
        classified, "reason",
        F.when(F.col("outcome") == REJECTED, F.col("raw_text")).alias("raw_text"))


def stage_lines(lines: DataFrame, path: str, by_file: bool = False,
                mode: str = "errorifexists") -> DataFrame:
    """Validate lines once and write accepted and rejected ones to ``path``.

    With ``by_file`` the staging table is laid out by file_name, so a step
    that handles one release file reads only that file's rows.  A replayed
    stream batch passes ``mode="overwrite"`` to restage its own folder.

    Reading a line's fields takes far longer than moving it, and a large release may be stored
    as one piece that can't be split, so lines are spread evenly over the tasks first, unless they are laid out by file.
    """
    spread = lines if by_file else lines.hint("rebalance")
    writer = validated_lines(spread).write.mode(mode)
    if by_file:
        writer = writer.partitionBy("file_name")
    writer.parquet(path)
    return lines.sparkSession.read.parquet(path)


def _in_range(period_from: str | None, period_to: str | None):
    cond = F.lit(True)
    if period_from is not None:
        cond = cond & (F.col(PERIOD) >= F.lit(period_from))
    if period_to is not None:
        cond = cond & (F.col(PERIOD) <= F.lit(period_to))
    return cond


def new_rejects(staged: DataFrame, stored: DataFrame) -> DataFrame:
    """Rejected lines not yet quarantined, one row per (file_name, line_no)."""
    return (staged.where(F.col("reason").isNotNull())
            .select("file_name", "line_no", "raw_text", "reason")
            .dropDuplicates(["file_name", "line_no"])
            .join(stored.select("file_name", "line_no"), ["file_name", "line_no"], "left_anti"))


def new_organisations(accepted: DataFrame, stored: DataFrame) -> DataFrame:
    """Codes not yet stored, each with the parent and name of its first line."""
    first = first_seen(accepted, [ENTITY], ["ParentOrg", "OrgName"])
    return first.join(stored.select(ENTITY), ENTITY, "left_anti")


def new_facts(accepted: DataFrame, stored: DataFrame) -> DataFrame:
    """Keys not yet stored, each with the measures of its first line."""
    first = first_seen(accepted, _KEY, MEASURES)
    return first.join(stored.select(*_KEY), _KEY, "left_anti")


def merge_staged(staged: DataFrame, store: PanelStore, period_from: str | None = None,
                 period_to: str | None = None, months: list[str] | None = None,
                 on_new_facts: Callable[[DataFrame], None] | None = None) -> None:
    """Append what a staged batch adds: rejects, then organisations, then facts.

    Each append anti-joins against the table as listed when the step starts,
    so the step reads a fixed snapshot and a repeated step adds nothing.
    ``months`` (the accepted months of the batch) is looked up when not given.
    ``on_new_facts`` gets the new facts before they are appended.
    """
    spark = staged.sparkSession
    store.append_rejects(new_rejects(staged, store.rejects(spark)))
    accepted = staged.where(F.col("reason").isNull() & _in_range(period_from, period_to))
    store.append_organisations(new_organisations(accepted, store.organisations(spark)))
    if months is None:
        months = [r[0] for r in accepted.select(PERIOD).distinct().collect()]
    stored_facts = store.facts(spark).where(F.col(PERIOD).isin(months))
    added = new_facts(accepted, stored_facts)
    if on_new_facts:
        on_new_facts(added)
    store.append_facts(added)


def refresh(lines: DataFrame, store: PanelStore, work_dir: str | None = None,
            period_from: str | None = None, period_to: str | None = None,
            export: bool = True) -> None:
    """Merge ``lines`` into ``store``.

    With ``period_from``/``period_to`` only accepted lines of those months
    (inclusive) may add organisations or facts; every line is still
    validated and rejects are still quarantined.
    """
    spark: SparkSession = lines.sparkSession
    store.create(spark)
    work = work_dir or new_work_dir(spark, "refresh")
    merge_staged(stage_lines(lines, f"{work}/staged"), store, period_from, period_to)
    if export:
        export_code_list(store.organisations(spark), store.code_list_path)


def release_files_in_arrival_order(lines: DataFrame) -> list[str]:
    """Names of the release files, ordered by arrival time and then name.

    One row per release file reaches the driver, never a line.
    """
    files = (lines.groupBy("file_name").agg(F.min("received_at").alias("received_at"))
             .orderBy("received_at", "file_name"))
    return [r.file_name for r in files.collect()]


def refresh_file_by_file(lines: DataFrame, store: PanelStore,
                         work_dir: str | None = None) -> list[str]:
    """Replay the refresh one release file at a time, in arrival order.

    Each step merges one file against the tables the previous step left, as
    monthly reruns would, and leaves both tables complete.  Lines are
    validated once into a staging table laid out by file, so each step reads
    only its own file.  Returns the files in the order they were applied.
    """
    spark = lines.sparkSession
    store.create(spark)
    work = work_dir or new_work_dir(spark, "file-by-file")
    staged = stage_lines(lines, f"{work}/staged", by_file=True)
    order = release_files_in_arrival_order(lines)
    # One row per release file with the months its accepted lines carry.
    months = {r.file_name: list(r.months) for r in
              staged.where(F.col("reason").isNull()).groupBy("file_name")
              .agg(F.collect_set(PERIOD).alias("months")).collect()}
    for name in order:
        merge_staged(staged.where(F.col("file_name") == F.lit(name)), store,
                     months=months.get(name, []))
    export_code_list(store.organisations(spark), store.code_list_path)
    return order


# Reference SQL for DuckDB over tables named like the sources; the tests
# compare the refreshed tables with it.

def _first_seen_sql(keys: str, where: str = "") -> str:
    return (f"SELECT * FROM accepted {where} QUALIFY row_number() OVER "
            f"(PARTITION BY {keys} ORDER BY received_at, file_name, line_no) = 1")


_FACT_LIST = ", ".join(["Period", "OrgCode"] + MEASURES)


def _refreshed_facts_sql(where: str = "") -> str:
    return (_CLASSIFIED_LINES_SQL + f", first AS ({_first_seen_sql('Period, OrgCode', where)})\n"
            f"SELECT {_FACT_LIST} FROM monthly_facts UNION ALL\n"
            f"SELECT {_FACT_LIST} FROM first f WHERE NOT EXISTS (SELECT 1 FROM monthly_facts m "
            "WHERE m.Period = f.Period AND m.OrgCode = f.OrgCode)")


REFRESH_STORE_SQL = _refreshed_facts_sql()

REFRESH_ORGANISATIONS_SQL = (
    _CLASSIFIED_LINES_SQL + f", firstorg AS ({_first_seen_sql('OrgCode')})\n"
    "SELECT OrgCode, ParentOrg, OrgName FROM org_register UNION ALL\n"
    "SELECT OrgCode, ParentOrg, OrgName FROM firstorg f WHERE NOT EXISTS "
    "(SELECT 1 FROM org_register o WHERE o.OrgCode = f.OrgCode)")

REBUILD_STORE_SQL = (_CLASSIFIED_LINES_SQL
                     + f", first AS ({_first_seen_sql('Period, OrgCode')})\n"
                     f"SELECT {_FACT_LIST} FROM first")

REFRESH_DATE_RANGE_SQL = _refreshed_facts_sql("WHERE Period BETWEEN '2026-01' AND '2026-06'")

MONTH_BY_MONTH_REFRESH_SQL = REFRESH_STORE_SQL

EXPORT_CODE_LIST_SQL = "SELECT OrgCode, ParentOrg, OrgName FROM org_register"
