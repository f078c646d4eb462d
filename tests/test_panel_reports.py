"""Every panel report against its reference SQL, on a clean and an odd folder."""

import pytest

from edpanel import jobs
from edpanel.plans import panel_reports as reports
from edpanel.plans import trends
from tests.support import assert_same_rows, data_dir

CASES = [
    ("top_emergency_trends", trends.TOP_EMERGENCY_TRENDS_SQL),
    ("top_long_wait_trends", trends.TOP_LONG_WAIT_TRENDS_SQL),
    ("org_long_wait_trend", trends.ORG_LONG_WAIT_TREND_SQL),
    ("org_emergency_trend", trends.ORG_EMERGENCY_TREND_SQL),
    ("complete_cohort", reports.COMPLETE_COHORT_SQL),
    ("always_positive_cohort", reports.ALWAYS_POSITIVE_COHORT_SQL),
    ("cohort_history", reports.COHORT_HISTORY_SQL),
    ("national_emergency_series", reports.NATIONAL_EMERGENCY_SERIES_SQL),
    ("emergency_total_by_org", reports.EMERGENCY_TOTAL_BY_ORG_SQL),
    ("peak_long_wait_by_org", reports.PEAK_LONG_WAIT_BY_ORG_SQL),
    ("emergency_series_maps", reports.EMERGENCY_SERIES_MAPS_SQL),
    ("long_wait_series_arrays", reports.LONG_WAIT_SERIES_ARRAYS_SQL),
    ("reporting_completeness", reports.REPORTING_COMPLETENESS_SQL),
    ("reporting_gaps", reports.REPORTING_GAPS_SQL),
    ("orgs_reporting_by_period", reports.ORGS_REPORTING_BY_PERIOD_SQL),
    ("organisations_per_parent", reports.ORGANISATIONS_PER_PARENT_SQL),
    ("parent_emergency_trends", reports.PARENT_EMERGENCY_TRENDS_SQL),
    ("emergency_share_of_parent", reports.EMERGENCY_SHARE_OF_PARENT_SQL),
    ("top_emergency_by_parent", reports.TOP_EMERGENCY_BY_PARENT_SQL),
    ("top_long_wait_by_parent", reports.TOP_LONG_WAIT_BY_PARENT_SQL),
    ("monthly_long_wait_leaders", reports.MONTHLY_LONG_WAIT_LEADERS_SQL),
    ("emergency_month_over_month", reports.EMERGENCY_MONTH_OVER_MONTH_SQL),
    ("rolling_emergency_average", reports.ROLLING_EMERGENCY_AVERAGE_SQL),
    ("long_wait_year_over_year", reports.LONG_WAIT_YEAR_OVER_YEAR_SQL),
    ("four_hour_breach_rate", reports.FOUR_HOUR_BREACH_RATE_SQL),
    ("long_wait_trend_slope", reports.LONG_WAIT_TREND_SLOPE_SQL),
    ("approx_top_long_wait_orgs", reports.APPROX_TOP_LONG_WAIT_ORGS_SQL),
    ("shared_organisation_names", reports.SHARED_ORGANISATION_NAMES_SQL),
    ("store_integrity_check", reports.STORE_INTEGRITY_CHECK_SQL),
    ("emergency_by_org_type", reports.EMERGENCY_BY_ORG_TYPE_SQL),
    ("monthly_bulletin", reports.MONTHLY_BULLETIN_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, name, sql, folder):
    df = getattr(jobs, name)(spark, data_dir(folder))
    assert_same_rows(df, sql, data_dir(folder), digits=6)


def test_series_map_entries_in_period_order(spark):
    from pyspark.sql import functions as F

    df = jobs.emergency_series_maps(spark, data_dir("sf0.01"))
    keys = df.select(F.map_keys("series").alias("k"))
    unsorted = keys.where(F.col("k") != F.sort_array("k")).count()
    assert unsorted == 0
