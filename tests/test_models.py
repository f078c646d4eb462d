"""Forecasts, anomaly flags and shape groups against brute-force pandas
versions, plus the approximate reports against their stated error bounds."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from edpanel import jobs
from edpanel.plans import models
from edpanel.plans import panel_reports as reports
from edpanel.schema import FACT_SCHEMA, MEASURES
from tests.support import data_dir, duck_rows


def _facts_pandas(spark, folder):
    df = spark.read.parquet(f"{data_dir(folder)}/monthly_facts.parquet").toPandas()
    df["es"] = df[["EmergencyType1", "EmergencyType2", "EmergencyOther"]].fillna(0).sum(axis=1)
    df["m"] = df["Period"].str[:4].astype(int) * 12 + df["Period"].str[5:7].astype(int)
    return df


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_forecast_matches_per_organisation_least_squares(spark, folder):
    pdf = _facts_pandas(spark, folder)
    want = {}
    for code, g in pdf.groupby("OrgCode"):
        x = (g["m"] - g["m"].max()).astype(float)
        # A ridge on the slope is one more row that asks for a slope of 0.
        w = np.sqrt(0.9 ** -x.to_numpy())
        centre = np.average(x, weights=w ** 2)
        design = np.vstack([np.column_stack([w, w * (x - centre)]), [0.0, 1.0]])
        (mean, slope), *_ = np.linalg.lstsq(design, np.append(w * g["es"].to_numpy(dtype=float), 0.0), rcond=None)
        value = mean + slope * (1 - centre)
        want[code] = max(value, 0.0)
    got = {r.OrgCode: r.forecast for r in jobs.forecast_emergency_next_month(
        spark, data_dir(folder)).collect()}
    assert set(got) == set(want)
    for code, value in want.items():
        assert math.isclose(got[code], value, rel_tol=1e-6, abs_tol=1e-6), code


def test_forecast_beats_zero_on_held_out_month(spark):
    facts = spark.read.parquet(f"{data_dir('sf0.01')}/monthly_facts.parquet")
    last = facts.groupBy("OrgCode").agg(F.max("Period").alias("last"))
    held = facts.join(last, "OrgCode").where(F.col("Period") == F.col("last"))
    train = facts.join(last, "OrgCode").where(F.col("Period") < F.col("last")).drop("last")
    fc = models.forecast_emergency_next_month(train)
    actual = held.select("OrgCode", F.col("Period").alias("forecast_period"),
                         (F.coalesce("EmergencyType1", F.lit(0)) + F.coalesce("EmergencyType2", F.lit(0))
                          + F.coalesce("EmergencyOther", F.lit(0))).alias("actual"))
    scored = fc.join(actual, ["OrgCode", "forecast_period"])
    err = scored.agg(F.avg(F.abs(F.col("forecast") - F.col("actual"))).alias("mae"),
                     F.avg(F.abs(F.col("actual"))).alias("zero_mae")).first()
    assert scored.count() > 0
    assert err.mae < 0.5 * err.zero_mae


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_anomalies_match_pandas_robust_scores(spark, folder):
    pdf = _facts_pandas(spark, folder)
    want = set()
    for measure, col in (("Twelveplus", "Twelveplus"), ("EmergencySum", "es")):
        for code, g in pdf.groupby("OrgCode"):
            v = g[["Period", col]].dropna()
            med = v[col].median()
            mad = (v[col] - med).abs().median()
            score = (v[col] - med).abs() / np.sqrt((1.4826 * mad) ** 2 + max(med, 1))
            want |= {(code, p, measure) for p in v.loc[score > 3.5, "Period"]}
    got = {(r.OrgCode, r.Period, r.measure) for r in jobs.detect_anomalous_months(
        spark, data_dir(folder)).collect()}
    assert got == want


def test_a_jump_in_a_constant_series_is_flagged(spark):
    # Made-up organisation: 23 months without long waits and one with 500.
    rows = [(f"{2020 + i // 12}-{i % 12 + 1:02d}", "A", *[500 if i == 23 and m == "Twelveplus" else 0 for m in MEASURES])
            for i in range(24)]
    found = models.detect_anomalous_months(spark.createDataFrame(rows, FACT_SCHEMA)).collect()
    assert [(r.Period, r.measure, r.direction) for r in found] == [("2021-12", "Twelveplus", "high")]


def test_same_shape_lands_in_same_group(spark):
    # Made-up organisations: B is A scaled up, D is C scaled up, and A and C
    # move in opposite directions.
    rows = []
    for i in range(24):
        period = f"{2020 + (7 + i) // 12}-{(7 + i) % 12 + 1:02d}"
        up, down = 10 + i, 40 - i
        wave = 20 + (5 if i % 2 else -5)
        for code, es, lw in (("A", up, up), ("B", 10 * up, 10 * up), ("C", down, down),
                             ("D", 7 * down, 7 * down), ("E", wave, wave), ("F", 3 * wave, 3 * wave)):
            values = {m: 0 for m in MEASURES}
            values.update(EmergencyType1=es, Twelveplus=lw)
            rows.append((period, code, *[values[m] for m in MEASURES]))
    facts = spark.createDataFrame(rows, FACT_SCHEMA)
    groups = {r.OrgCode: r.cluster for r in models.cluster_trend_shapes(facts, k=3).collect()}
    assert groups["A"] == groups["B"] and groups["C"] == groups["D"] and groups["E"] == groups["F"]
    assert len({groups["A"], groups["C"], groups["E"]}) == 3


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_quantiles_within_rank_bound(spark, folder):
    got = {r.Period: r for r in jobs.approx_emergency_quantiles(spark, data_dir(folder)).collect()}
    _, rows = duck_rows("""
        SELECT Period, coalesce(EmergencyType1, 0) + coalesce(EmergencyType2, 0)
               + coalesce(EmergencyOther, 0) AS v FROM monthly_facts""", data_dir(folder))
    values = pd.DataFrame(rows, columns=["Period", "v"])
    values = values[values["v"] > 0]
    assert set(got) == set(values["Period"])
    for period, g in values.groupby("Period"):
        s = np.sort(g["v"].to_numpy())
        n = len(s)
        assert got[period].n == n
        bound = max(1, n / 100)
        for q, value in ((0.5, got[period].median), (0.9, got[period].p90)):
            target = math.ceil(q * n)
            positions = np.nonzero(s == value)[0] + 1
            assert len(positions) and min(abs(positions - target)) <= bound, (period, q)


def test_approx_top_totals_are_exact(spark):
    got = jobs.approx_top_long_wait_orgs(spark, data_dir("sf0.01"))
    _, want = duck_rows(reports.APPROX_TOP_LONG_WAIT_ORGS_SQL, data_dir("sf0.01"))
    assert sorted(map(tuple, got.collect())) == sorted(want)
