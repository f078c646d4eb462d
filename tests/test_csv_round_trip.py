"""Positional CSV splitting against Python's csv writer on generated rows."""

import csv
import io
import random

from pyspark.sql import functions as F

from edpanel.functions.csv_fields import CORRUPT_FIELD, split_line
from edpanel.schema import RAW_FIELDS

ALPHABET = ["a", "B", "7", " ", ",", '"', "'", "é", "-", "."]


def _random_field(rng: random.Random) -> str:
    return "".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 6)))


def test_split_matches_csv_writer(spark):
    rng = random.Random(20240101)
    rows = []
    for i in range(400):
        count = rng.choice([21, 22, 22, 22, 23])
        fields = [_random_field(rng) for _ in range(count)]
        out = io.StringIO()
        csv.writer(out, lineterminator="").writerow(fields)
        rows.append((i, out.getvalue(), fields))
    df = spark.createDataFrame([(i, line) for i, line, _ in rows], "id int, line string")
    got = {r.id: r.f for r in df.select("id", split_line(F.col("line")).alias("f")).collect()}
    for i, line, fields in rows:
        parsed = got[i]
        if len(fields) != 22:
            assert parsed[CORRUPT_FIELD] is not None, line
            continue
        assert parsed[CORRUPT_FIELD] is None, line
        want = [f if f != "" else None for f in fields]
        assert [parsed[name] for name in RAW_FIELDS] == want, line
