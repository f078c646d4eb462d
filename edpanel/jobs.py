"""Entry points of the form ``job(spark, folder) -> DataFrame``.

``folder`` holds the source tables as Parquet (see :mod:`edpanel.sources.tables`).
Each job reads what it needs, builds its plan and returns the result lazily,
except the jobs that maintain a store: those write their tables first and
return what was written, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edpanel.plans import changes, download, fetching, lookups, models
from edpanel.plans import panel_reports as reports
from edpanel.plans import release_audits as audits
from edpanel.plans import refresh, summaries, trends
from edpanel.session import new_work_dir
from edpanel.sources import calendar, code_list
from edpanel.sources import tables as src
from edpanel.sources.store import PanelStore

DEFAULT_CODE = "R00"
CALENDAR_START = "2020-08"
CALENDAR_AS_OF = "2027-01-10"


def top_emergency_trends(spark: SparkSession, folder: str) -> DataFrame:
    return trends.top_emergency_trends(src.monthly_facts(spark, folder),
                                       src.org_register(spark, folder))


def top_long_wait_trends(spark: SparkSession, folder: str) -> DataFrame:
    return trends.top_long_wait_trends(src.monthly_facts(spark, folder),
                                       src.org_register(spark, folder))


def org_long_wait_trend(spark: SparkSession, folder: str, code: str = DEFAULT_CODE) -> DataFrame:
    return trends.org_long_wait_trend(src.monthly_facts(spark, folder), code)


def org_emergency_trend(spark: SparkSession, folder: str, code: str = DEFAULT_CODE) -> DataFrame:
    return trends.org_emergency_trend(src.monthly_facts(spark, folder), code)


def complete_cohort(spark: SparkSession, folder: str) -> DataFrame:
    return reports.complete_cohort(src.monthly_facts(spark, folder))


def always_positive_cohort(spark: SparkSession, folder: str) -> DataFrame:
    return reports.always_positive_cohort(src.monthly_facts(spark, folder))


def cohort_history(spark: SparkSession, folder: str) -> DataFrame:
    return reports.cohort_history(src.monthly_facts(spark, folder))


def national_emergency_series(spark: SparkSession, folder: str) -> DataFrame:
    return reports.national_emergency_series(src.monthly_facts(spark, folder))


def emergency_total_by_org(spark: SparkSession, folder: str) -> DataFrame:
    return reports.emergency_total_by_org(src.monthly_facts(spark, folder))


def peak_long_wait_by_org(spark: SparkSession, folder: str) -> DataFrame:
    return reports.peak_long_wait_by_org(src.monthly_facts(spark, folder))


def emergency_series_maps(spark: SparkSession, folder: str) -> DataFrame:
    return reports.emergency_series_maps(src.monthly_facts(spark, folder))


def long_wait_series_arrays(spark: SparkSession, folder: str) -> DataFrame:
    return reports.long_wait_series_arrays(src.monthly_facts(spark, folder))


def reporting_completeness(spark: SparkSession, folder: str) -> DataFrame:
    return reports.reporting_completeness(src.monthly_facts(spark, folder))


def reporting_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return reports.reporting_gaps(src.monthly_facts(spark, folder))


def orgs_reporting_by_period(spark: SparkSession, folder: str) -> DataFrame:
    return reports.orgs_reporting_by_period(src.monthly_facts(spark, folder))


def organisations_per_parent(spark: SparkSession, folder: str) -> DataFrame:
    return reports.organisations_per_parent(src.org_register(spark, folder))


def parent_emergency_trends(spark: SparkSession, folder: str) -> DataFrame:
    return reports.parent_emergency_trends(src.monthly_facts(spark, folder),
                                           src.org_register(spark, folder))


def emergency_share_of_parent(spark: SparkSession, folder: str) -> DataFrame:
    return reports.emergency_share_of_parent(src.monthly_facts(spark, folder),
                                             src.org_register(spark, folder))


def top_emergency_by_parent(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_emergency_by_parent(src.monthly_facts(spark, folder),
                                           src.org_register(spark, folder))


def top_long_wait_by_parent(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_long_wait_by_parent(src.monthly_facts(spark, folder),
                                           src.org_register(spark, folder))


def monthly_long_wait_leaders(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_long_wait_leaders(src.monthly_facts(spark, folder))


def emergency_month_over_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.emergency_month_over_month(src.monthly_facts(spark, folder))


def rolling_emergency_average(spark: SparkSession, folder: str) -> DataFrame:
    return reports.rolling_emergency_average(src.monthly_facts(spark, folder))


def long_wait_year_over_year(spark: SparkSession, folder: str) -> DataFrame:
    return reports.long_wait_year_over_year(src.monthly_facts(spark, folder))


def four_hour_breach_rate(spark: SparkSession, folder: str) -> DataFrame:
    return reports.four_hour_breach_rate(src.monthly_facts(spark, folder))


def long_wait_trend_slope(spark: SparkSession, folder: str) -> DataFrame:
    return reports.long_wait_trend_slope(src.monthly_facts(spark, folder))


def approx_emergency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_emergency_quantiles(src.monthly_facts(spark, folder))


def approx_top_long_wait_orgs(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_top_long_wait_orgs(src.monthly_facts(spark, folder))


def shared_organisation_names(spark: SparkSession, folder: str) -> DataFrame:
    return reports.shared_organisation_names(src.org_register(spark, folder))


def store_integrity_check(spark: SparkSession, folder: str) -> DataFrame:
    return reports.store_integrity_check(src.monthly_facts(spark, folder),
                                         src.org_register(spark, folder))


def parse_releases(spark: SparkSession, folder: str) -> DataFrame:
    return audits.parse_releases(src.release_lines(spark, folder))


def refresh_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine the malformed lines and return the quarantine table."""
    store = PanelStore(new_work_dir(spark, "rejects"))
    store.create(spark)
    store.append_rejects(audits.refresh_rejects(src.release_lines(spark, folder)))
    return store.rejects(spark)


def normalise_periods(spark: SparkSession, folder: str) -> DataFrame:
    return audits.normalise_periods(src.release_lines(spark, folder))


def measure_parse_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audits.measure_parse_audit(src.release_lines(spark, folder))


def release_file_profile(spark: SparkSession, folder: str) -> DataFrame:
    return audits.release_file_profile(src.release_lines(spark, folder))


def release_total_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return audits.release_total_reconciliation(src.release_lines(spark, folder))


def late_rows(spark: SparkSession, folder: str) -> DataFrame:
    return audits.late_rows(src.release_lines(spark, folder))


def late_files(spark: SparkSession, folder: str) -> DataFrame:
    return audits.late_files(src.release_lines(spark, folder))


def duplicate_release_lines(spark: SparkSession, folder: str) -> DataFrame:
    return audits.duplicate_release_lines(src.release_lines(spark, folder))


def new_organisation_codes(spark: SparkSession, folder: str) -> DataFrame:
    return audits.new_organisation_codes(src.release_lines(spark, folder),
                                         src.org_register(spark, folder))


def pending_fact_keys(spark: SparkSession, folder: str) -> DataFrame:
    return audits.pending_fact_keys(src.release_lines(spark, folder),
                                    src.monthly_facts(spark, folder))


def ignored_revisions(spark: SparkSession, folder: str) -> DataFrame:
    return audits.ignored_revisions(src.release_lines(spark, folder))


def organisation_renames(spark: SparkSession, folder: str) -> DataFrame:
    return audits.organisation_renames(src.release_lines(spark, folder))


def stored_vs_release_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    return audits.stored_vs_release_mismatches(src.monthly_facts(spark, folder),
                                               src.release_lines(spark, folder))


def approx_distinct_orgs_by_period(spark: SparkSession, folder: str) -> DataFrame:
    return audits.approx_distinct_orgs_by_period(src.release_lines(spark, folder))


def _seeded_store(spark: SparkSession, folder: str, label: str) -> PanelStore:
    """A new store in the shared work folder, started from the folder's stored tables."""
    store = PanelStore(new_work_dir(spark, label))
    store.seed(src.org_register(spark, folder), src.monthly_facts(spark, folder))
    return store


def refresh_store(spark: SparkSession, folder: str) -> DataFrame:
    store = _seeded_store(spark, folder, "refresh-store")
    refresh.refresh(src.release_lines(spark, folder), store)
    return store.facts(spark)


def refresh_organisations(spark: SparkSession, folder: str) -> DataFrame:
    store = _seeded_store(spark, folder, "refresh-organisations")
    refresh.refresh(src.release_lines(spark, folder), store)
    return store.organisations(spark)


def rebuild_store(spark: SparkSession, folder: str) -> DataFrame:
    store = PanelStore(new_work_dir(spark, "rebuild-store"))
    refresh.refresh(src.release_lines(spark, folder), store)
    return store.facts(spark)


def refresh_date_range(spark: SparkSession, folder: str, period_from: str = "2026-01",
                       period_to: str = "2026-06") -> DataFrame:
    store = _seeded_store(spark, folder, "refresh-date-range")
    refresh.refresh(src.release_lines(spark, folder), store,
                    period_from=period_from, period_to=period_to)
    return store.facts(spark)


def _summarised_store(spark: SparkSession, folder: str) -> summaries.SummaryStore:
    store = summaries.SummaryStore(new_work_dir(spark, "summarised-store"))
    store.seed(src.org_register(spark, folder), src.monthly_facts(spark, folder))
    refresh.refresh(src.release_lines(spark, folder), store)
    return store


def refreshed_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Both every-month cohorts after a refresh, from the month bits that it keeps up to date."""
    return summaries.cohorts_from_bits(_summarised_store(spark, folder).month_bits(spark))


def refreshed_month_totals(spark: SparkSession, folder: str) -> DataFrame:
    """The nation's monthly figures after a refresh, worked out again only for months that it touched."""
    return _summarised_store(spark, folder).month_totals(spark)


def month_by_month_refresh(spark: SparkSession, folder: str) -> DataFrame:
    store = _seeded_store(spark, folder, "month-by-month")
    refresh.refresh_file_by_file(src.release_lines(spark, folder), store)
    return store.facts(spark)


def export_code_list(spark: SparkSession, folder: str) -> DataFrame:
    path = f"{new_work_dir(spark, 'code-list')}/code_list"
    code_list.export_code_list(src.org_register(spark, folder), path)
    return code_list.read_code_list(spark, path)


def validate_codes(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.validate_codes(src.code_lookups(spark, folder), src.org_register(spark, folder))


def invalid_lookup_codes(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.invalid_lookup_codes(src.code_lookups(spark, folder),
                                        src.org_register(spark, folder))


def most_requested_codes(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.most_requested_codes(src.code_lookups(spark, folder),
                                        src.org_register(spark, folder))


def misspelt_codes(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.misspelt_codes(src.code_lookups(spark, folder), src.org_register(spark, folder))


def organisation_successors(spark: SparkSession, folder: str) -> DataFrame:
    return changes.organisation_successors(src.monthly_facts(spark, folder), src.org_register(spark, folder))


def trend_level_shifts(spark: SparkSession, folder: str) -> DataFrame:
    return changes.trend_level_shifts(src.monthly_facts(spark, folder))


def refresh_and_chart(spark: SparkSession, folder: str, code: str = DEFAULT_CODE) -> DataFrame:
    """The data of the four trend charts from tables refreshed with the release lines."""
    store = _seeded_store(spark, folder, "refresh-and-chart")
    refresh.refresh(src.release_lines(spark, folder), store)
    return trends.trend_charts(store.facts(spark), store.organisations(spark), code)


def answer_trend_requests(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.answer_trend_requests(src.code_lookups(spark, folder), src.org_register(spark, folder),
                                         src.monthly_facts(spark, folder))


def fact_revision_history(spark: SparkSession, folder: str) -> DataFrame:
    return audits.fact_revision_history(src.release_lines(spark, folder))


def monthly_bulletin(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_bulletin(src.monthly_facts(spark, folder), src.org_register(spark, folder))


def fetch_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return fetching.fetch_outcomes(src.fetch_log(spark, folder))


def unfetched_months(spark: SparkSession, folder: str, start: str = CALENDAR_START,
                     as_of: str = CALENDAR_AS_OF) -> DataFrame:
    months = calendar.month_calendar(spark, start, as_of)
    return fetching.unfetched_months(months, src.monthly_facts(spark, folder))


def forecast_emergency_next_month(spark: SparkSession, folder: str) -> DataFrame:
    return models.forecast_emergency_next_month(src.monthly_facts(spark, folder))


def detect_anomalous_months(spark: SparkSession, folder: str) -> DataFrame:
    return models.detect_anomalous_months(src.monthly_facts(spark, folder))


def cluster_trend_shapes(spark: SparkSession, folder: str) -> DataFrame:
    return models.cluster_trend_shapes(src.monthly_facts(spark, folder))


def emergency_by_org_type(spark: SparkSession, folder: str) -> DataFrame:
    return reports.emergency_by_org_type(src.monthly_facts(spark, folder))


#: Where releases are published, and the day up to which the downloads below ask for them.
PUBLISHER = "https://stats.example.org/uploads"
DOWNLOADED_AS_OF = "2027-01-10"


def _recorded_tries(spark: SparkSession, folder: str) -> DataFrame:
    months = calendar.month_calendar(spark, calendar.FIRST_DATA_MONTH, DOWNLOADED_AS_OF)
    return download.tries_from_responses(calendar.release_manifest(months, PUBLISHER),
                                         src.read_table(spark, folder, "release_responses"))


def download_attempt_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every try of a download run, as new rows of the attempt log."""
    return download.attempt_log(_recorded_tries(spark, folder), src.read_table(spark, folder, src.FETCH_LOG))


def download_and_load(spark: SparkSession, folder: str) -> DataFrame:
    """The fact table after downloading every month's release into the stored tables."""
    work = new_work_dir(spark, "download")
    store = PanelStore(f"{work}/store").seed(src.org_register(spark, folder), src.monthly_facts(spark, folder))
    _recorded_tries(spark, folder).write.parquet(f"{work}/tries")
    download.load_downloads(spark.read.parquet(f"{work}/tries"), store, f"{work}/refresh")
    return store.facts(spark)
