"""Code lookups, download reports and the release calendar."""

import datetime as dt

import pytest

from edpanel import jobs
from edpanel.plans import fetching, lookups
from edpanel.sources.calendar import month_calendar, release_manifest
from tests.support import assert_same_rows, data_dir

CASES = [
    ("validate_codes", lookups.VALIDATE_CODES_SQL),
    ("invalid_lookup_codes", lookups.INVALID_LOOKUP_CODES_SQL),
    ("most_requested_codes", lookups.MOST_REQUESTED_CODES_SQL),
    ("answer_trend_requests", lookups.ANSWER_TREND_REQUESTS_SQL),
    ("fetch_outcomes", fetching.FETCH_OUTCOMES_SQL),
    ("unfetched_months", fetching.UNFETCHED_MONTHS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, name, sql, folder):
    df = getattr(jobs, name)(spark, data_dir(folder))
    assert_same_rows(df, sql, data_dir(folder))


def test_calendar_ends_the_month_before(spark):
    months = [r.data_month for r in month_calendar(spark, "2020-08", "2024-01-15").collect()]
    assert len(months) == 41 and months[0] == "2020-08" and months[-1] == "2023-12"
    assert month_calendar(spark, "2020-08", "2020-08-15").count() == 0
    assert month_calendar(spark, "2020-08", "2020-09-01").first().month == dt.date(2020, 8, 1)


def test_manifest_folder_is_the_next_month(spark):
    cal = month_calendar(spark, "2020-08", "2021-02-01")
    urls = {r.data_month: r.url for r in release_manifest(cal, "https://host/up/").collect()}
    assert urls["2020-08"].endswith("/up/2020/09/Monthly-AE-August-2020.csv")
    assert urls["2020-12"].endswith("/up/2021/01/Monthly-AE-December-2020.csv")


def test_validation_is_exact(spark):
    orgs = spark.createDataFrame([("R00", "P", "N"), ("A01", "P", "N")],
                                 "OrgCode string, ParentOrg string, OrgName string")
    asks = spark.createDataFrame(
        [(1, "R00", 3), (2, "r00", 3), (3, " R00", 4), (4, "", 4), (5, None, 3), (6, "N", 4)],
        "lookup_id long, code_text string, menu_option int")
    got = {r.lookup_id: r.is_valid for r in lookups.validate_codes(asks, orgs).collect()}
    assert got == {1: True, 2: False, 3: False, 4: False, 5: False, 6: False}
    bad = {r.code_text: r.suggestion for r in lookups.invalid_lookup_codes(asks, orgs).collect()}
    assert bad == {"r00": "R00", " R00": "R00", "": None, "N": None}
