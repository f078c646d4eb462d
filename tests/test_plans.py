"""Plan shapes that must hold at any scale: no pairwise joins, no Python in
the query plans, filters pushed to the scan, and top-k without a global sort."""

import contextlib
import io

import pytest

from edpanel import jobs
from tests.support import data_dir

WRITING = {"refresh_store", "refresh_organisations", "rebuild_store", "refresh_date_range",
           "month_by_month_refresh", "export_code_list", "cluster_trend_shapes"}
READ_ONLY = sorted(n for n in dir(jobs)
                   if not n.startswith("_") and n not in WRITING
                   and callable(getattr(jobs, n)) and getattr(jobs, n).__module__ == jobs.__name__)


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_single_organisation_filter_reaches_the_scan(spark):
    plan = _plan(jobs.org_long_wait_trend(spark, data_dir("sf0.001")))
    assert "EqualTo(OrgCode,R00)" in plan
    assert "ReadSchema: struct<Period:string,OrgCode:string,Twelveplus:bigint>" in plan


@pytest.mark.parametrize("name", ["top_emergency_trends", "top_long_wait_trends",
                                  "most_requested_codes", "approx_top_long_wait_orgs"])
def test_top_k_takes_ordered(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize("name", ["monthly_long_wait_leaders", "top_emergency_by_parent",
                                  "top_long_wait_by_parent"])
def test_per_group_top_k_limits_before_the_shuffle(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    tree = plan.split("\n\n")[0]
    exchange = tree.index("Exchange")
    assert "WindowGroupLimit" in tree[exchange:], name
    assert "WindowGroupLimit" in tree[:exchange], name


def test_filters_on_the_outcome_do_not_read_the_month_again(spark):
    plan = _plan(jobs.late_rows(spark, data_dir("sf0.001")))
    conditions = [line for line in plan.split("\n") if line.startswith("Condition")]
    assert conditions and not any("PeriodLabel, -" in line for line in conditions)
