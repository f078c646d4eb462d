"""Month bits and totals that follow each load, against a full count of the facts."""

import pytest

from edpanel import jobs
from edpanel.operators import cohort
from edpanel.plans import panel_reports, summaries
from edpanel.schema import FACT_SCHEMA
from tests import support


def _facts(spark, rows):
    """Made-up facts: (period, organisation, long waits), with 5 emergencies each."""
    blank = dict.fromkeys(FACT_SCHEMA.fieldNames())
    return spark.createDataFrame([tuple((blank | {"Period": p, "OrgCode": o, "Twelveplus": w, "EmergencyType1": 5}).values())
                                  for p, o, w in rows], FACT_SCHEMA)


def _rows(df):
    return sorted(map(tuple, df.collect()))


def _same_as_full_count(spark, store):
    facts, bits = store.facts(spark), store.month_bits(spark)
    found = summaries.cohorts_from_bits(bits)
    assert _rows(found.where("complete").select("OrgCode", "periods")) == _rows(cohort.complete_cohort(facts))
    assert (_rows(found.where("always_positive").select("OrgCode", "positive_periods"))
            == _rows(cohort.always_positive_cohort(facts)))
    assert _rows(summaries.gaps_from_bits(bits)) == _rows(panel_reports.reporting_gaps(facts))
    assert _rows(store.month_totals(spark)) == _rows(summaries.month_totals(facts))


def test_summaries_follow_loads_in_any_order(spark, tmp_path):
    store = summaries.SummaryStore(str(tmp_path / "store")).create(spark)
    _same_as_full_count(spark, store)
    # Months before the first data month, at the ends of blocks of 64 months, and blocks that A skips.
    loads = [[("2025-11", "A", 1), ("2025-12", "A", None), ("2025-12", "B", 2)], [("2015-03", "A", 3), ("2020-07", "B", 0)],
             [("2020-08", "B", 4), ("2025-11", "B", 5), ("2015-04", "C", -1)], [("2036-08", "A", 1), ("2036-08", "B", 1)], []]
    for rows in loads:
        store.append_facts(_facts(spark, rows))
        _same_as_full_count(spark, store)


def test_a_stopped_load_is_completed_by_loading_again(spark, tmp_path, monkeypatch):
    store = summaries.SummaryStore(str(tmp_path / "store")).seed(
        spark.createDataFrame([], "OrgCode string, ParentOrg string, OrgName string"), _facts(spark, [("2021-01", "A", 1)]))
    more = _facts(spark, [("2021-01", "B", 2), ("2021-02", "A", 0)])

    def stop(*args):
        raise InterruptedError

    with monkeypatch.context() as patched:
        patched.setattr(summaries.PanelStore, "append_facts", stop)
        with pytest.raises(InterruptedError):
            store.append_facts(more)
    store.append_facts(more)
    _same_as_full_count(spark, store)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_refreshed_summaries_match_sql(spark, folder):
    path = support.data_dir(folder)
    support.assert_same_rows(jobs.refreshed_cohorts(spark, path), summaries.REFRESHED_COHORTS_SQL, path)
    support.assert_same_rows(jobs.refreshed_month_totals(spark, path), summaries.REFRESHED_MONTH_TOTALS_SQL, path)
