"""Short streams over a few landed release files, one of them stopped and started again."""

import pytest
from pyspark.sql import functions as F

from edpanel.plans import trends
from edpanel.plans.refresh import refresh
from edpanel.sources import tables as src
from edpanel.sources.store import PanelStore
from tests import support

FILES = ["Monthly-AE-November-2025.csv", "Monthly-AE-December-2025.csv", "Monthly-AE-January-2026.csv"]


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    """Three release files, landed one after another, and their lines."""
    lines = src.release_lines(spark, support.data_dir("sf0.001")).where(F.col("file_name").isin(FILES))
    path = str(tmp_path_factory.mktemp("landing") / "files")
    for name in FILES:
        lines.where(F.col("file_name") == name).coalesce(1).write.mode("append").parquet(path)
    return path, lines


def _store(spark, path):
    folder = support.data_dir("sf0.001")
    return PanelStore(str(path)).seed(src.org_register(spark, folder), src.monthly_facts(spark, folder))


def _rows(df):
    return sorted(map(repr, df.collect()))


@pytest.fixture(scope="module")
def refreshed(spark, landed, tmp_path_factory):
    store = _store(spark, tmp_path_factory.mktemp("refreshed") / "store")
    refresh(landed[1], store)
    return store


def test_charts_hold_the_four_reports(spark, refreshed):
    facts, orgs = refreshed.facts(spark), refreshed.organisations(spark)
    code = trends.top_emergency_trends(facts, orgs).first().OrgCode
    charts = {name: [r for r in trends.trend_charts(facts, orgs, code).collect() if r.chart == name]
              for name in ("top_long_waits", "top_emergencies", "org_long_waits", "org_emergencies")}
    assert [(r.rank, r.OrgCode, r.Period, r.value) for r in charts["top_emergencies"]] == [
        (r["rank"], r.OrgCode, r.Period, r.EmergencySum) for r in trends.top_emergency_trends(facts, orgs).collect()]
    assert [(r.rank, r.Period, r.value) for r in charts["org_long_waits"]] == [(None, r.Period, r.Twelveplus) for r in trends.org_long_wait_trend(facts, code).collect()]
    assert charts["top_long_waits"] and {r.OrgName for r in charts["org_emergencies"]} == {r.OrgName for r in orgs.where(F.col("OrgCode") == code).collect()}
    assert {r.chart for r in trends.trend_charts(facts, orgs, "no code").collect()} == {"top_long_waits", "top_emergencies"}
