"""The refresh against reference SQL, plus its rerun, batching and round-trip properties."""

import pytest
from pyspark.sql import functions as F

from edpanel import jobs
from edpanel.plans import refresh as rf
from edpanel.session import new_work_dir
from edpanel.sources import tables as src
from edpanel.sources.store import PanelStore
from tests.support import assert_same_rows, data_dir, normalise

CASES = [
    ("refresh_store", rf.REFRESH_STORE_SQL),
    ("refresh_organisations", rf.REFRESH_ORGANISATIONS_SQL),
    ("rebuild_store", rf.REBUILD_STORE_SQL),
    ("refresh_date_range", rf.REFRESH_DATE_RANGE_SQL),
    ("export_code_list", rf.EXPORT_CODE_LIST_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, name, sql, folder):
    df = getattr(jobs, name)(spark, data_dir(folder))
    assert_same_rows(df, sql, data_dir(folder))


def _seeded(spark, folder):
    store = PanelStore(new_work_dir(spark, "test-store"))
    return store.seed(src.org_register(spark, folder), src.monthly_facts(spark, folder))


def _snapshot(spark, store):
    return (normalise(store.facts(spark).collect()),
            normalise(store.organisations(spark).collect()),
            normalise(store.rejects(spark).collect()))


def test_rerun_changes_nothing(spark):
    folder = data_dir("sf0.001")
    store = _seeded(spark, folder)
    lines = src.release_lines(spark, folder)
    rf.refresh(lines, store)
    before = _snapshot(spark, store)
    rf.refresh(lines, store)
    assert _snapshot(spark, store) == before
    assert store.facts(spark).count() > src.monthly_facts(spark, folder).count()


def test_batches_in_arrival_order_equal_one_batch(spark):
    folder = data_dir("sf0.001")
    lines = src.release_lines(spark, folder)
    one = _seeded(spark, folder)
    rf.refresh(lines, one)
    split = _seeded(spark, folder)
    cut = lines.agg(F.percentile_approx(F.unix_seconds("received_at"), 0.5)).first()[0]
    early = lines.where(F.unix_seconds("received_at") <= cut)
    late = lines.where(F.unix_seconds("received_at") > cut)
    rf.refresh(early, split)
    rf.refresh(late, split)
    assert _snapshot(spark, one) == _snapshot(spark, split)


def test_month_by_month_equals_one_batch(spark):
    folder = data_dir("sf0.001")
    lines = src.release_lines(spark, folder)
    batch = _seeded(spark, folder)
    rf.refresh(lines, batch)
    replay = _seeded(spark, folder)
    order = rf.refresh_file_by_file(lines, replay)
    assert len(order) == lines.select("file_name").distinct().count()
    assert _snapshot(spark, batch) == _snapshot(spark, replay)


def test_keys_unique_and_every_fact_has_an_organisation(spark):
    folder = data_dir("odd")
    store = _seeded(spark, folder)
    rf.refresh(src.release_lines(spark, folder), store)
    facts = store.facts(spark)
    assert facts.count() == facts.select("Period", "OrgCode").distinct().count()
    orphans = facts.join(store.organisations(spark), "OrgCode", "left_anti").count()
    assert orphans == 0
    orgs = store.organisations(spark)
    assert orgs.count() == orgs.select("OrgCode").distinct().count()
