"""The refresh of changed files: what it loads, counts and finishes."""

import hashlib

import pytest
from pyspark.sql import functions as F

from edpanel.plans import ledger
from edpanel.plans.refresh import REFRESH_ORGANISATIONS_SQL, REFRESH_STORE_SQL
from edpanel.sources import tables as src
from tests import support


@pytest.fixture
def lines(spark):
    return src.release_lines(spark, support.data_dir("sf0.001"))


def _store(spark, path):
    store = ledger.LedgerStore(str(path))
    return store.seed(src.org_register(spark, support.data_dir("sf0.001")), src.monthly_facts(spark, support.data_dir("sf0.001")))


def test_only_changed_files_are_loaded(spark, tmp_path, lines):
    store, folder = _store(spark, tmp_path / "store"), support.data_dir("sf0.001")
    stored, known = store.facts(spark).count(), store.organisations(spark).count()
    early = lines.where("received_at < timestamp '2026-07-01'")
    last = early.agg(F.max(F.struct("received_at", "file_name"))["file_name"]).first()[0]
    first = ledger.refresh_changed_files(early.where((F.col("file_name") != last) | (F.col("line_no") <= 20)), store)
    second = ledger.refresh_changed_files(lines, store)
    files = lines.select("file_name").distinct().count()
    assert first == early.select("file_name").distinct().count() and second == files - first + 1
    assert ledger.refresh_changed_files(lines, store) == 0
    support.assert_same_rows(store.facts(spark), REFRESH_STORE_SQL, folder)
    support.assert_same_rows(store.organisations(spark), REFRESH_ORGANISATIONS_SQL, folder)
    found = {r.file_name: r for r in ledger.files_in_ledger(store.ledger(spark)).collect()}
    assert len(found) == files and found[last].run == 2
    assert sum(r.new_facts for r in found.values()) == store.facts(spark).count() - stored
    assert sum(r.new_organisations for r in found.values()) == store.organisations(spark).count() - known
    text = {r.line_no: r.raw_text for r in lines.where(F.col("file_name") == last).collect()}
    assert found[last].content_hash == hashlib.sha256("".join(text[i] + "\n" for i in sorted(text)).encode()).hexdigest()
    rejects = store.rejects(spark)
    assert rejects.count() == rejects.select("file_name", "line_no").distinct().count() > 0


def test_a_stopped_run_is_finished_by_the_next(spark, tmp_path, lines):
    class StoppingStore(ledger.LedgerStore):
        def append_facts(self, rows):
            raise InterruptedError

    whole, store = _store(spark, tmp_path / "whole"), _store(spark, tmp_path / "stopped")
    ledger.refresh_changed_files(lines, whole)
    with pytest.raises(InterruptedError):
        ledger.refresh_changed_files(lines, StoppingStore(store.root))
    assert store.ledger(spark).isEmpty()
    assert ledger.refresh_changed_files(lines, store) == 0
    for table in ("ledger", "facts", "organisations"):
        assert sorted(map(repr, getattr(store, table)(spark).collect())) == sorted(map(repr, getattr(whole, table)(spark).collect()))
