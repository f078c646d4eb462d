"""Successors, level shifts and misspelt codes against brute force on made-up organisations."""

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from edpanel.plans import changes, lookups
from edpanel.schema import FACT_SCHEMA, ORGANISATION_SCHEMA
from tests import support

MONTHS = [f"{2021 + m // 12}-{m % 12 + 1:02d}" for m in range(30)]


def _facts(spark, rows):
    """(Period, OrgCode, attendances, long waits, emergencies) as fact rows."""
    full = [[month, code, attended, None, None, *[None] * 9, None, waits, emergencies, *[None] * 3] for month, code, attended, waits, emergencies in rows]
    return spark.createDataFrame([tuple(r) for r in full], FACT_SCHEMA)


def test_successors_match_greedy_pairs(spark):
    rng = random.Random(8)
    spans, parents = {}, {}
    for i in range(120):
        code, cut = f"O{i:03d}", rng.choice([5, 9, 20])
        spans[code] = (MONTHS[:cut] if rng.random() < 0.5 else MONTHS[cut:], rng.choice([0, 100, 100, 110, 118, *range(80, 130, 3)]))
        parents[code] = rng.choice(["North ", "South", None])
    facts = _facts(spark, [(m, code, size, None, None) for code, (months, size) in spans.items() for m in months])
    orgs = spark.createDataFrame([(code, parent, "same name") for code, parent in parents.items()], ORGANISATION_SCHEMA)
    pairs = sorted((abs(n - o) / o, old, new, olds[-1], news[0]) for (old, (olds, o)), (new, (news, n)) in itertools.permutations(spans.items(), 2)
                   if o and parents[old] and parents[old] == parents[new] and olds[-1] != MONTHS[-1]
                   and news[0] == MONTHS[MONTHS.index(olds[-1]) + 1] and abs(n - o) / o <= 0.2)
    taken, expected = set(), []
    for difference, old, new, last, first in pairs:
        if not {old, new} & taken:
            taken |= {old, new}
            expected.append((old, new, last, first, difference))
    found = changes.organisation_successors(facts, orgs)
    assert len(expected) > 10 and sorted(map(tuple, found.collect())) == sorted(expected)
    assert changes.organisation_successors(facts.limit(0), orgs).count() == 0


def test_organisations_of_the_first_month_took_over_from_none(spark):
    facts = _facts(spark, [(m, "old", 100, None, None) for m in MONTHS[:5]] + [(m, "new", 100, None, None) for m in MONTHS[5:8]])
    orgs = spark.createDataFrame([("old", "P", "n"), ("new", "P", "n")], ORGANISATION_SCHEMA)
    assert sorted((r.code, r.is_new, r["at"]) for r in changes._hand_overs(facts, orgs).collect()) == [
        ("new", True, MONTHS[5]), ("old", False, MONTHS[5])]


def _brute_levels(values, shortest):
    n = len(values)
    best = None
    for k in range(1, max(1, n // shortest) + 1):
        for breaks in itertools.combinations(range(1, n), k - 1):
            edges = [0, *breaks, n]
            if k > 1 and min(b - a for a, b in zip(edges, edges[1:])) < shortest:
                continue
            spread = sum(((values[a:b] - values[a:b].mean()) ** 2).sum() for a, b in zip(edges, edges[1:]))
            score = n * math.log(1 + spread / n) + 2 * k * math.log(n)
            if best is None or score < best[0] - 1e-9:
                best = score, edges[:-1]
    return best[1]


def test_levels_match_every_split():
    rng = np.random.default_rng(3)
    for n in [1, 2, 5, 6, 7, *rng.integers(6, 16, 60)]:
        steps = np.repeat(rng.integers(0, 30, 8), 4)[:n] if rng.random() < 0.7 else np.zeros(n)
        values = (steps + rng.integers(0, 3, n)).astype(float)
        assert changes.split_levels(values, 3) == _brute_levels(values, 3), values


def test_level_shifts_skip_missing_values(spark):
    rows = [(m, "A", 1, None if i == 3 else (5 if i < 15 else 50), i) for i, m in enumerate(MONTHS)] + [(MONTHS[0], "B", 1, None, None)]
    found = changes.trend_level_shifts(_facts(spark, rows)).where("measure = 'long_waits' or OrgCode = 'B'").orderBy("OrgCode", "segment").collect()
    assert [tuple(r) for r in found] == [("A", "long_waits", 1, MONTHS[0], MONTHS[14], 14, 5.0), ("A", "long_waits", 2, MONTHS[15], MONTHS[29], 15, 50.0),
                                         ("B", "emergency", 1, MONTHS[0], MONTHS[0], 1, 0.0)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_misspelt_codes_match_all_distances(spark, folder):
    path = support.data_dir(folder)
    found = lookups.misspelt_codes(spark.read.parquet(f"{path}/code_lookups.parquet"), spark.read.parquet(f"{path}/org_register.parquet"))
    support.assert_same_rows(found, lookups.MISSPELT_CODES_SQL, path)


def test_misspelt_code_cases(spark):
    texts = ["r0", " R00 ", "R00", "", "É1", "x" * 5000, None, "R010", "RR0", "0R0"]
    typed = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "lookup_id long, code_text string").withColumn("menu_option", F.lit(3))
    orgs = spark.createDataFrame([("R00", "P", "n"), ("r00 ", "P", "n"), ("É12", "P", "n"), ("X", "P", "n")], ORGANISATION_SCHEMA)
    assert {tuple(r)[:3] for r in lookups.misspelt_codes(typed, orgs).collect()} == {
        ("r0", "R00", 1), ("r0", "r00 ", 1), (" R00 ", "R00", 0), (" R00 ", "r00 ", 0), ("", "X", 1), ("É1", "É12", 1),
        ("R010", "R00", 1), ("R010", "r00 ", 1), ("RR0", "R00", 1), ("RR0", "r00 ", 1)}
