"""The whole monthly job: calendar, manifest, download and load.

Months run from the first data month through the month before ``as_of``.
Each release is downloaded once per run (in parallel, with retries), the
results are written to the run's work folder, and the successful bodies are
split into lines and merged into the store by the ordinary refresh.  With
``only_missing`` the manifest first drops months the fact table already
holds, so a rerun fetches only what is new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edpanel.plans.fetching import unfetched_months
from edpanel.plans.refresh import refresh
from edpanel.session import new_work_dir
from edpanel.sources.calendar import FIRST_DATA_MONTH, month_calendar, release_manifest
from edpanel.sources.fetch import Fetcher, fetch_to_table, http_get, lines_from_bodies
from edpanel.sources.store import PanelStore


def tries_from_responses(manifest: DataFrame, responses: DataFrame, most_tries: int = 3) -> DataFrame:
    """One row per try that a download makes when each address answers as recorded.

    ``responses`` holds what try ``try_no`` of a ``url`` gets; a try without a
    record gets nothing.  An address is tried again after an error, no status
    or a status of 500 or more.
    """
    tries = manifest.select("*", F.explode(F.expr(f"sequence(1L, {most_tries}L)")).alias("try_no"))
    answered = tries.join(responses.select("url", "try_no", "status", "error", "elapsed_ms", "body"),
                          ["url", "try_no"], "left")
    final = F.col("error").isNull() & F.coalesce(F.col("status") < 500, F.lit(False))
    earlier = Window.partitionBy("url").orderBy("try_no").rowsBetween(Window.unboundedPreceding, -1)
    return (answered.withColumn("_done", F.coalesce(F.max(final).over(earlier), F.lit(False)))
            .where(~F.col("_done")).drop("_done"))


def final_answers(tries: DataFrame) -> DataFrame:
    """One row per address: how many tries it took, and what the last one got."""
    answer = F.struct("status", "error", F.when((F.col("status") == 200) & F.col("error").isNull(), F.col("body")).alias("body"))
    return (tries.groupBy("url", "data_month", "file_name")
            .agg(F.count(F.lit(1)).alias("attempts"), F.max_by(answer, "try_no").alias("_last"))
            .select("url", "data_month", "file_name", "attempts", "_last.*"))


def attempt_log(tries: DataFrame, log: DataFrame) -> DataFrame:
    """The tries of one run as new rows of the attempt log, numbered after its last run and attempt."""
    last = log.agg(F.coalesce(F.max("run_id"), F.lit(0)).alias("run"), F.coalesce(F.max("attempt_id"), F.lit(0)).alias("attempt")).first()
    place = F.row_number().over(Window.orderBy("url", "try_no"))
    got_body = (F.col("status") == 200) & F.col("error").isNull()
    return tries.withColumn("_place", place).select(
        (F.lit(last["attempt"]) + F.col("_place")).cast("bigint").alias("attempt_id"),
        F.lit(last["run"] + 1).cast("bigint").alias("run_id"), "url", "try_no",
        F.current_timestamp().alias("requested_at"), "status", "error",
        F.when(got_body, F.length("body")).cast("bigint").alias("bytes"), "elapsed_ms")


def load_downloads(fetched: DataFrame, store: PanelStore, work_dir: str) -> None:
    """Load the bodies of successful downloads, in the order of their data months.

    Whichever download finishes first, a key's first line is that of its earliest month's file.
    """
    ok = fetched.where((F.col("status") == 200) & F.col("error").isNull())
    in_month_order = ok.withColumn("fetched_at", F.to_timestamp(F.concat("data_month", F.lit("-01"))))
    refresh(lines_from_bodies(in_month_order), store, work_dir=work_dir)


def download_and_load(spark: SparkSession, store: PanelStore, base_url: str,
                      start: str = FIRST_DATA_MONTH, as_of: str | None = None,
                      fetch: Fetcher = http_get, only_missing: bool = False,
                      work_dir: str | None = None) -> DataFrame:
    """Download every release of the calendar and load it into ``store``.

    Returns the status row of every address fetched in this run.
    """
    work = work_dir or new_work_dir(spark, "download")
    store.create(spark)
    calendar = month_calendar(spark, start, as_of)
    if only_missing:
        calendar = calendar.join(unfetched_months(calendar, store.facts(spark)), "data_month",
                                 "left_semi")
    manifest = release_manifest(calendar, base_url)
    fetched = fetch_to_table(manifest, f"{work}/fetched", fetch=fetch)
    load_downloads(fetched, store, f"{work}/refresh")
    return fetched.select("url", "data_month", "status", "error", "attempts",
                          F.length("body").cast("bigint").alias("bytes"))
