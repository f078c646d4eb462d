"""Loading recorded downloads: month order, broken bytes, broken bodies and lines with thousands of fields."""

import os

from pyspark.sql import functions as F

from edpanel.plans import download
from edpanel.session import new_work_dir
from edpanel.sources.calendar import month_calendar, release_manifest
from edpanel.sources.store import PanelStore

HEADER = b"any header\n"
RESPONSES = "url string, try_no bigint, status int, error string, elapsed_ms bigint, body binary"


def _line(name: bytes, value: int) -> bytes:
    return b",".join([b"X-AUGUST-2020", b"R1", b"North", name, *[b"%d" % value] * 18]) + b"\n"


def test_first_line_is_the_earliest_months_and_bad_input_stops_nothing(spark):
    # Made-up answers: August comes on the third try, and its name has a byte that isn't UTF-8.
    manifest = spark.createDataFrame([("2020-08", "u8", "a.csv"), ("2020-09", "u9", "b.csv"), ("2020-10", "u10", "c.csv")],
                                     "data_month string, url string, file_name string")
    responses = spark.createDataFrame([
        ("u8", 1, 503, None, 5, None), ("u8", 2, 200, "incomplete body", 5, HEADER),
        ("u8", 3, 200, None, 900, HEADER + _line(b"O\x92Hara", 8) + b"," * 25000),
        ("u9", 1, 200, None, 1, HEADER + _line(b"Later", 9)), ("u9", 2, 200, None, 1, HEADER),
    ], RESPONSES)
    tries = download.tries_from_responses(manifest, responses)
    assert sorted((r.url, r.try_no) for r in tries.collect()) == [
        ("u10", 1), ("u10", 2), ("u10", 3), ("u8", 1), ("u8", 2), ("u8", 3), ("u9", 1)]
    work = new_work_dir(spark, "test-download")
    store = PanelStore(f"{work}/store").create(spark)
    download.load_downloads(tries, store, f"{work}/refresh")
    assert [(r.Period, r.OrgCode, r.Twelveplus) for r in store.facts(spark).collect()] == [("2020-08", "R1", 8)]
    assert [r.OrgName for r in store.organisations(spark).collect()] == ["O\ufffdHara"]
    assert [r.reason for r in store.rejects(spark).collect()] == ["field_count"]


def test_seeding_replaces_a_used_store(spark):
    store = PanelStore(f"{new_work_dir(spark, 'test-seed')}/store").create(spark)
    organisations = spark.createDataFrame([("R1", "North", "One")], store.organisations(spark).schema)
    for period in ("2020-08", "2020-09"):
        facts = spark.range(1).select(*[F.lit(period if f.name == "Period" else "R1" if f.name == "OrgCode" else 1).cast(f.dataType).alias(f.name)
                                        for f in store.facts(spark).schema])
        store.seed(organisations, facts)
    assert [r.Period for r in store.facts(spark).collect()] == ["2020-09"]


def make_flaky(counters: str):
    """A made-up transport for the test: 503 twice for August, no answer ever
    for September, 404 for October and a small body otherwise.  Attempts are
    counted in files under ``counters``, so they survive across worker calls."""

    def flaky(url, timeout):
        counter_file = os.path.join(counters, url.rsplit("/", 1)[-1])
        n = int(open(counter_file).read()) if os.path.exists(counter_file) else 0
        with open(counter_file, "w") as f:
            f.write(str(n + 1))
        if "August" in url:
            return (503, None, None) if n < 2 else (200, b"h\r\nx,y\r\n", None)
        if "September" in url:
            return None, None, "timeout"
        if "October" in url:
            return 404, None, None
        return 200, b"header\nline one\nline two\n", None

    return flaky
