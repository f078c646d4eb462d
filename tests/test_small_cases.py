"""Small hand-built inputs with the awkward cases: copies, revisions, totals,
mixed-case labels, quoted commas, late keys, ties and shared names.
All organisations, names and figures here are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from edpanel.functions.measures import to_count
from edpanel.functions.periods import normalise_period
from edpanel.operators.cohort import always_positive_cohort, complete_cohort
from edpanel.operators.parse import accepted_lines, classify_lines, parse_releases, refresh_rejects
from edpanel.plans import panel_reports, release_audits, trends
from edpanel.plans.refresh import refresh
from edpanel.schema import FACT_SCHEMA, MEASURES, RELEASE_LINE_SCHEMA
from edpanel.session import new_work_dir
from edpanel.sources.store import PanelStore

HEADER = "Period,Code,Parent,Name," + ",".join(f"m{i}" for i in range(1, 19))
AUGUST = [
    HEADER,
    "MSitAE-AUGUST-2020,A01,REGION NORTH ,ALPHA TRUST," + ",".join(str(i) for i in range(1, 19)),
    'MSitAE-AUGUST-2020,8B02,REGION SOUTH,"BRAVO, KING\'S & CO",0,0,0,0,0,0,0,0,0,0,0,0,0,2,5,0,0,0',
    "MSitAE-AUGUST-2020,A01,REGION NORTH ,ALPHA DUPLICATE," + ",".join(["9"] * 18),
    "TOTAL,TOTAL,TOTAL,TOTAL,1,2,3,4,5,6,7,8,9,10,11,12,13,16,20,16,17,18",
]
SEPTEMBER = [
    HEADER + "\r",
    "MSitAE-September-2020,A01,REGION WEST,ALPHA RENAMED,0,0,0,0,0,0,0,0,0,0,0,0,0,3,10,20,30,0\r",
    "MSitAE-AUGUST-2020,8B02,REGION SOUTH,BRAVO REVISED," + ",".join(["7"] * 18) + "\r",
    "MSitAE-AUGUST-2020,C03,REGION SOUTH,CHARLIE LATE,0,0,0,0,0,0,0,0,0,0,0,0,0,1,1,1,1,0\r",
    "\r",
    "MSitAE-AUG-2020,D04,REGION SOUTH,BAD LABEL," + ",".join(["1"] * 18) + "\r",
    "MSitAE-AUGUST-2020,D05,REGION SOUTH,SHORT," + ",".join(["1"] * 17) + "\r",
    "MSitAE-AUGUST-2020,,REGION SOUTH,NO CODE," + ",".join(["1"] * 18) + "\r",
    "TOTAL,TOTAL,TOTAL,TOTAL,0,0,0,0,0,0,0,0,0,0,0,0,0,3,10,20,30,0\r",
]


def _lines(spark):
    aug_at = dt.datetime(2020, 9, 10, 9, 0)
    sep_at = dt.datetime(2020, 10, 10, 9, 0)
    rows = [("Monthly-AE-August-2020.csv", i + 1, aug_at, t) for i, t in enumerate(AUGUST)]
    rows += [("Monthly-AE-September-2020.csv", i + 1, sep_at, t) for i, t in enumerate(SEPTEMBER)]
    rows.append(rows[2])  # a line delivered twice
    return spark.createDataFrame(rows, RELEASE_LINE_SCHEMA)


def _emergency(r):
    return sum(getattr(r, m) or 0 for m in ("EmergencyType1", "EmergencyType2", "EmergencyOther"))


def test_refresh_of_two_files(spark):
    store = PanelStore(new_work_dir(spark, "small-refresh"))
    refresh(_lines(spark), store)
    orgs = {r.OrgCode: (r.ParentOrg, r.OrgName) for r in store.organisations(spark).collect()}
    assert orgs == {"8B02": ("REGION SOUTH", "BRAVO, KING'S & CO"),
                    "A01": ("REGION NORTH ", "ALPHA TRUST"),
                    "C03": ("REGION SOUTH", "CHARLIE LATE")}
    facts = {(r.Period, r.OrgCode): (r.Twelveplus, _emergency(r))
             for r in store.facts(spark).collect()}
    assert facts == {("2020-08", "8B02"): (2, 5), ("2020-08", "A01"): (14, 48),
                     ("2020-08", "C03"): (1, 3), ("2020-09", "A01"): (3, 60)}
    reasons = {r.line_no: r.reason for r in store.rejects(spark).collect()}
    assert reasons == {6: "bad_period", 7: "field_count", 8: "blank_code"}
    before = sorted(map(tuple, store.facts(spark).collect()))
    refresh(_lines(spark), store)
    assert sorted(map(tuple, store.facts(spark).collect())) == before
    assert store.rejects(spark).count() == 3


def test_each_line_is_skipped_rejected_or_accepted(spark):
    lines = _lines(spark)
    accepted = parse_releases(lines).count()
    rejected = refresh_rejects(lines).count()
    assert (accepted, rejected) == (6, 3)
    assert parse_releases(lines).select("file_name", "line_no").distinct().count() == 6


@pytest.mark.parametrize("label,period", [
    ("MSitAE-AUGUST-2020", "2020-08"), ("x-august-2020", "2020-08"), ("x-May-2021-rev", "2021-05"),
    ("x-AUG-2020", None), ("x-AUGUST-20", None), ("Total", None), ("", None),
    ("X-2020-08", None), ("x-august-2020x", None), (None, None)])
def test_period_labels(spark, label, period):
    got = spark.createDataFrame([(label,)], "l string").select(normalise_period("l")).first()[0]
    assert got == period


@pytest.mark.parametrize("text,value", [
    ("12", 12), ("12.0", 12), (" 12 ", 12), ("-3", -3), ("", None), ("-", None),
    ("1,234", None), ("1.5", None), ("7.5", None), ("+5", None), ("12\r", None),
    ("99999999999999999999", None), (None, None)])
def test_counts(spark, text, value):
    got = spark.createDataFrame([(text,)], "t string").select(to_count("t")).first()[0]
    assert got == value


# Emergency total / Twelveplus per month; None means no row.
PANEL = {
    "A01": ("ALPHA", [(10, 1), (20, 2), (30, 3), (40, 0)]),
    "B02": ("BRAVO", [(25, 9), (25, 1), (25, 1), (25, 0)]),
    "C03": ("CHARLIE", [None, (500, 50), (500, 50), (500, 0)]),
    "D04": ("DELTA", [(50, 99), (50, 0), (50, 99), (50, 0)]),
    "E05": ("TWIN", [(1, 1), (1, 1), (1, 1), (1, 0)]),
    "F06": ("TWIN", [(90, 4), (90, 4), (90, 4), (90, 0)]),
    "G07": ("GOLF", [(5, 3), (5, 3), (5, 3), (5, 0)]),
    "H08": ("HOTEL", [(2, 2), (2, 2), (2, 2), (2, 0)]),
}
MONTHS = ["2020-08", "2020-09", "2020-10", "2020-11"]


def _panel(spark):
    rows = []
    for code, (_, cells) in PANEL.items():
        for month, cell in zip(MONTHS, cells):
            if cell is None:
                continue
            values = {m: 0 for m in MEASURES}
            values.update(EmergencyType1=cell[0], Twelveplus=cell[1])
            rows.append((month, code, *[values[m] for m in MEASURES]))
    facts = spark.createDataFrame(rows, FACT_SCHEMA)
    orgs = spark.createDataFrame([(c, "P", n) for c, (n, _) in PANEL.items()],
                                 "OrgCode string, ParentOrg string, OrgName string")
    return facts, orgs


def test_cohorts(spark):
    facts, _ = _panel(spark)
    assert {r.OrgCode for r in complete_cohort(facts).collect()} == set(PANEL) - {"C03"}
    assert ({r.OrgCode for r in always_positive_cohort(facts).collect()}
            == {"A01", "B02", "E05", "F06", "G07", "H08"})


def test_top_trends_rank_by_sum_and_by_peak(spark):
    facts, orgs = _panel(spark)
    q3 = trends.top_emergency_trends(facts, orgs).collect()
    ranking = sorted({(r.rank, r.OrgCode, r.score) for r in q3})
    assert ranking == [(1, "F06", 360), (2, "D04", 200), (3, "A01", 100), (4, "B02", 100),
                       (5, "G07", 20)]
    assert len(q3) == 20
    f06 = sorted((r.Period, r.EmergencySum) for r in q3 if r.OrgCode == "F06")
    assert [v for _, v in f06] == [90, 90, 90, 90]
    q2 = trends.top_long_wait_trends(facts, orgs).collect()
    assert sorted({(r.rank, r.OrgCode, r.score) for r in q2}) == [
        (1, "B02", 9), (2, "F06", 4), (3, "A01", 3), (4, "G07", 3), (5, "H08", 2)]
    assert len(q2) == 20 and sum(1 for r in q2 if r.Twelveplus == 0) == 5


def test_single_organisation_series(spark):
    facts, _ = _panel(spark)
    c03 = sorted(map(tuple, trends.org_long_wait_trend(facts, "C03").collect()))
    assert c03 == [("2020-09", 50), ("2020-10", 50), ("2020-11", 0)]
    a01 = sorted(map(tuple, trends.org_emergency_trend(facts, "A01").collect()))
    assert [v for _, v in a01] == [10, 20, 30, 40]
    assert trends.org_emergency_trend(facts, "a01").count() == 0
    empty = facts.where(F.lit(False))
    assert trends.top_emergency_trends(empty, _panel(spark)[1]).count() == 0
    assert trends.top_long_wait_trends(empty, _panel(spark)[1]).count() == 0


def test_trend_series_come_in_order(spark):
    facts, orgs = _panel(spark)
    q3 = [(r.rank, r.Period) for r in trends.top_emergency_trends(facts, orgs).collect()]
    assert q3 == sorted(q3)
    c03 = [r.Period for r in trends.org_long_wait_trend(facts, "C03").collect()]
    assert c03 == sorted(c03)


def test_release_audits_row_by_row(spark):
    lines = _lines(spark)
    known = spark.createDataFrame([("A01", "P", "ALPHA TRUST")], "OrgCode string, ParentOrg string, OrgName string")
    august, september = "Monthly-AE-August-2020.csv", "Monthly-AE-September-2020.csv"
    found = release_audits.new_organisation_codes(lines, known).collect()
    assert sorted((r.OrgCode, r.first_file, r.first_line, r.lines) for r in found) == [
        ("8B02", august, 3, 2), ("C03", september, 4, 1)]
    revised = release_audits.ignored_revisions(lines).collect()
    assert sorted(tuple(r) for r in revised) == [
        ("2020-08", "8B02", september, 3, august, 3, 18), ("2020-08", "A01", august, 4, august, 2, 17)]


def test_late_files_count_only_later_months(spark):
    days = {"August-2020": 9, "August-2020-revised": 12, "September-2020": 10, "October-2020": 11, "November-2020": 11}
    rows = [(f"Monthly-AE-{name}.csv", 1, dt.datetime(2021, 1, day), "") for name, day in days.items()]
    rows.append(("no month.csv", 1, dt.datetime(2021, 1, 1), ""))
    late = release_audits.late_files(spark.createDataFrame(rows, RELEASE_LINE_SCHEMA)).collect()
    assert [(r.file_name, r.file_month, r.overtaken_by) for r in late] == [
        ("Monthly-AE-August-2020-revised.csv", "2020-08", 3)]


def test_store_integrity_counts_each_violation(spark):
    facts, orgs = _panel(spark)
    one = facts.where("OrgCode = 'A01' and Period = '2020-08'")
    broken = (facts.unionAll(one).unionAll(one.withColumn("OrgCode", F.lit("none")).withColumn("Period", F.lit("2020-13")))
              .withColumn("Other", F.when(F.col("OrgCode") == "none", F.lit(None)).otherwise(F.col("Other")))
              .withColumn("AttOther", F.when(F.col("OrgCode") == "none", F.lit(-1)).otherwise(F.col("AttOther"))))
    found = panel_reports.store_integrity_check(broken, orgs.unionAll(orgs.where("OrgCode = 'A01'")))
    assert {r.check: r.violations for r in found.collect()} == {
        "duplicate_fact_keys": 1, "orphan_facts": 1, "bad_period": 1, "duplicate_org_codes": 1,
        "null_measures": 1, "negative_measures": 1}


def test_lines_with_very_many_commas(spark):
    # Made-up lines: names and rests longer than the CSV parser's limit of fields.
    head, counts = "EDSIT-May-2021,R00,P,", "," + ",".join(["1"] * 18)
    long_name = '"' + "a,"'""x,' * 15_000 + '"'
    texts = [head + long_name + counts, head + long_name + counts + ",9", "TOTAL" + "," * 30_000, "EDSIT-May-2021" + "," * 30_000]
    lines = spark.createDataFrame([("f.csv", i + 2, dt.datetime(2021, 6, 1), t) for i, t in enumerate(texts)], RELEASE_LINE_SCHEMA)
    found = classify_lines(lines).orderBy("line_no").select("outcome", "reason", "fields.PeriodLabel", F.length("fields.OrgName"), "fields.Other").collect()
    assert [tuple(r) for r in found] == [("accepted", None, "EDSIT-May-2021", 75_000, "1"), ("rejected", "field_count", "EDSIT-May-2021", 75_000, "1"),
                                         ("total", None, "TOTAL", None, None), ("rejected", "field_count", "EDSIT-May-2021", None, None)]


def test_month_names_are_ascii(spark):
    labels = ["X-Aprıl-2021", "X-AUGUſT-2021", "X-aPRIL-2021"]
    df = spark.createDataFrame([(i, x) for i, x in enumerate(labels)], "i int, label string")
    assert [r[0] for r in df.orderBy("i").select(normalise_period("label")).collect()] == [None, None, "2021-04"]


def test_lines_with_odd_counts_are_read_field_by_field(spark):
    """Made-up counts that a plain cast would read differently, alone and beside plain ones."""
    odd = {"12": 12, " 12 ": 12, "12.0": 12, "-3": -3, "007": 7, "-0": 0, "+5": None, "\t5": None, "7.5": None, "-": None, "": None, "9" * 20: None}
    lines = spark.createDataFrame([("made-up.csv", i, f"X-JUNE-2023,A,P,N,{text}" + ",1" * 17) for i, text in enumerate(odd, 2)],
                                  "file_name string, line_no long, raw_text string").withColumn("received_at", F.current_timestamp())
    found = accepted_lines(lines).orderBy("line_no").select(MEASURES[0], MEASURES[-1]).collect()
    assert [tuple(row) for row in found] == [(count, 1) for count in odd.values()]
