"""Document operators against brute-force versions on small made-up texts, odd rows included."""

import os
import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from edpanel.llm import byte_pairs, decontaminate, language_id, licences, near_duplicates, repeated_passages, toxicity
from edpanel.llm.jobs import vocabulary_path

SCHEMA = "doc_id long, text string, id string, least string, start string"
ALNUM = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def _rows(seed=3):
    """Made-up word salad with copies, edited copies, shared passages, ties and odd rows."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    base = [[rng.choice(words) for _ in range(rng.choice([3, 8, 40, 130, 260]))] for _ in range(25)]
    passage = [rng.choice(words) for _ in range(57)]
    texts = [" ".join(b) for b in base]
    for b in base[:12]:
        edited = b[:]
        for _ in range(max(1, len(b) // 60)):
            edited[rng.randrange(len(b))] = "edited"
        texts += [" ".join(edited), "\n".join(b), " ".join(b[: len(b) // 2] + passage + b[len(b) // 2:])]
    texts += [None, "", " \n\t ", "one", "ONE", "one", "é " * 60, "a b c d e", "x" * 3000, texts[0]]
    rows = [(i, t, "kept", None, "kept") for i, t in enumerate(texts)]
    return [*rows, rows[3], (None, texts[4], None, None, None), (7, "another text under a key that was used", None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_rows(), SCHEMA)


def test_near_duplicate_groups_match_all_pairs(spark, docs):
    rows = [r for r in _rows()]
    sets = []
    for _, text, *_ in rows:
        w = re.findall("[^\x20\x09-\x0d]+", (text or "").replace("ONE", "one"))
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = {r[0]: r[0] for r in rows}
    for _ in rows:
        for (a, *_), x in zip(rows, sets):
            for (b, *_), y in zip(rows, sets):
                if None not in (a, b) and x and 100 * len(x & y) >= 80 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    found = near_duplicates.near_duplicate_groups(docs).collect()
    assert sorted(map(repr, found)) == sorted(
        f"Row(doc_id={k!r}, n_shingles={len(s)}, component={group[k]!r})" for (k, *_), s in zip(rows, sets))
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns[0] == "doc_id" and sorted(kept.columns) == sorted(docs.columns)
    assert {r.doc_id for r in kept.collect()} == {k for k in group if group[k] == k}


@pytest.mark.parametrize("size", [4, 5, 7, 9, 16, 33, 80, 130, 255, 700])
def test_similar_sets_agree_in_a_segment(size):
    rng = np.random.default_rng(size)
    for _ in range(300):
        one = rng.integers(0, 1 << 63, size, dtype=np.uint64)
        gone = int(rng.integers(0, size // 5 + 1))
        most = (100 * (size - gone) - 80 * size) // 80
        new = rng.integers(0, 1 << 63, int(rng.integers(most // 2, most + 1)), dtype=np.uint64)
        other = np.concatenate([one[gone:], new])
        assert set(near_duplicates.parity_segments(one)) & set(near_duplicates.parity_segments(other))


def test_documents_that_share_a_common_line_are_compared_with_few(spark, monkeypatch):
    """Made-up texts: all have one line in common, and some are edited copies of others."""
    monkeypatch.setattr(near_duplicates, "COMMON_MEMBERS", 8)
    rng = random.Random(5)
    line = " ".join(f"common{i}" for i in range(9))
    texts = []
    for i in range(400):
        own = [f"w{rng.randrange(10 ** 6)}" for _ in range(40 if i % 2 else 14)]
        texts.append(" ".join(own) + " " + line)
        if i % 40 == 1:
            texts.append(" ".join(own[:-1]) + " " + line + " end")
            texts.append("start " + " ".join(own) + " " + line)
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    group = list(range(len(texts)))
    for _ in range(3):
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if 100 * len(x & y) >= 80 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    compared = []
    worth_comparing = near_duplicates._worth_comparing
    monkeypatch.setattr(near_duplicates, "_worth_comparing", lambda *tables: compared.append(worth_comparing(*tables)) or compared[0])
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: r.component for r in found.collect()} == dict(enumerate(group))
    assert any(a != b for a, b in enumerate(group))
    assert compared[0].select("id").distinct().count() < len(texts) / 4


def test_members_of_many_common_segments_are_compared_once(spark):
    def member(id, component, *segments):
        return id, 100, [0] * near_duplicates.SKETCH_WORDS, [(segment, component, 1) for segment in segments]

    members = spark.createDataFrame([member(1, 1, 3, 4, 9), member(5, 5, 2, 3, 4, 9), member(7, 7, 4, 9), member(8, 7, 9, 11)],
                                    "id long, n long, sketch array<long>, places array<struct<segment:long,component:long,main:long>>")
    pairs = near_duplicates._near_in_open_segments(members).collect()
    assert sorted(map(tuple, pairs)) == [(1, 5), (1, 7), (1, 8), (5, 7), (5, 8)]


def test_repeated_passages_match_every_window(spark, docs):
    rows = _rows()
    first = {}
    for key, text, *_ in rows:
        w = (text or "").split()
        for i in range(len(w) - 49):
            if key is not None:
                first[tuple(w[i:i + 50])] = min(key, first.get(tuple(w[i:i + 50]), key))
    wanted = []
    for key, text, *_ in rows:
        w = (text or "").split()
        gone = set()
        for i in range(len(w) - 49):
            if key is not None and first[tuple(w[i:i + 50])] < key:
                gone |= set(range(i, i + 50))
        wanted.append((str(key), len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    for layout in (False, True):
        found = repeated_passages.remove_repeated_passages(docs, layout=layout).select("doc_id", "deduplicated.*").collect()
        assert sorted((str(r.doc_id), r.n_words, r.n_removed, " ".join(r.text.split())) for r in found) == sorted(wanted)
    assert any(0 < w[2] < w[1] for w in wanted)


@pytest.mark.parametrize("pass_bytes", [8 << 20, 300])
def test_benchmark_matches_equal_all_windows(spark, docs, monkeypatch, pass_bytes):
    monkeypatch.setattr(decontaminate, "PASS_BYTES", pass_bytes)
    texts = [t for _, t, *_ in _rows() if t]
    items = [(1, " ".join(texts[3].split()[:30])), (2, "One"), (3, None), (4, texts[11].upper()), (5, "!!"), (1, "e a b")]
    windows = defaultdict(set)
    for item, text in items:
        w = ALNUM.findall((text or "").lower())
        for i in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[i:i + 10])].add(str(item))
    wanted = []
    for key, text, *_ in _rows():
        w = ALNUM.findall((text or "").lower())
        hit, found = set(), set()
        for window, names in windows.items():
            for i in range(len(w) - len(window) + 1):
                if tuple(w[i:i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    found |= names
        wanted.append((str(key), len(w), len(hit), sorted(found)))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = decontaminate.find_benchmark_matches(docs, benchmark).select("doc_id", "contamination.*").collect()
    assert sorted((str(r.doc_id), r.n_words, r.n_hit, sorted({m.item for m in r.matches})) for r in got) == sorted(wanted)


def test_tokens_equal_the_tokenizers_library(spark):
    rng = random.Random(5)
    alphabet = "abcdefghij é日\n\t .!'12<|\U0001f600"
    texts = [None, "", "a" * 3000, "=-" * 700, "x<|endoftext|> y", " a  b \n", "it's we'll"]
    texts += ["".join(rng.choice(alphabet) for _ in range(rng.randint(1, 90))) for _ in range(300)]
    tokenizer = Tokenizer.from_file(vocabulary_path())
    df = spark.createDataFrame(list(enumerate(texts)), "n int, text string")
    df = df.select("n", byte_pairs.encode_text("text", vocabulary_path()).alias("ids"))
    for row in df.select("*", byte_pairs.decode_ids("ids", vocabulary_path()).alias("back")).collect():
        text = texts[row.n] or ""
        assert row.ids == tokenizer.encode(text, add_special_tokens=False).ids
        assert row.back == text


def test_pieces_in_use_are_merged_once(monkeypatch):
    with open(vocabulary_path(), encoding="utf-8") as file:
        codec = byte_pairs.BytePairCodec(file.read(), cache_entries=8)
    merged, merge = [], codec.pieces.encode_piece
    monkeypatch.setattr(codec.pieces, "encode_piece", lambda piece: merged.append(piece) or merge(piece))
    for letter in "abcdefghijklmnopqrstuvwxyz":
        wanted = [*codec.merge(f"rare{letter}".encode()), *codec.merge(b" common")]
        assert codec.encode(f"rare{letter} common") == np.array(wanted, np.int32).tobytes()
    assert merged.count(" common") == 1


def test_words_are_counted_for_few_texts_at_a_time():
    texts, toxic = [f"same w{i} same" for i in range(2_500)], [i % 2 for i in range(2_500)]
    counted = list(toxicity.count_words(iter([pa.RecordBatch.from_arrays([pa.array(toxic), pa.array(texts)], ["toxic", "text"])])))
    assert max(part.num_rows for part in counted) <= toxicity.TEXTS_AT_ONCE + 1
    totals = pa.Table.from_batches(counted).group_by("word").aggregate([("ordinary", "sum"), ("toxic", "sum")])
    # The common word follows the start of each text, and a word of its own.
    assert sorted(totals["toxic_sum"].to_pylist())[-1] == 2_500 and totals.num_rows == 2_501


def test_licenses_by_phrase_and_notice(spark):
    texts = ["Under the MIT-License. mit license", "Licensed under the Apache License, version 2.0\nmore", None, "",
             "x\nPermission is hereby granted free of charge to any person who obtained a copy\ny", "license"]
    df = spark.createDataFrame(list(enumerate(texts)), "n int, text string")
    found = licences.scan_licenses(df).select("n", "licenses", licences.license_labels(F.col("licenses")).alias("labels"))
    got = {r.n: (r.licenses.n_words, [p.word for p in r.licenses.places], r.labels) for r in found.collect()}
    assert got == {0: (6, [2, 4], ["mit"]), 1: (9, [3], ["apache"]), 2: (0, [], []), 3: (0, [], []), 4: (16, [], ["mit"]), 5: (1, [], [])}


def test_notices_across_line_breaks():
    index = licences.NoticeIndex(licences.LICENSE_NOTICES, {}, 0.8)
    bsd = """Redistribution and use in source and binary forms, with or without
        modification, are permitted provided that the following conditions are met:"""
    mit = "Permission is hereby\n# granted, free of\n# charge, to any\n# person obtaining\n# a copy"
    other = ["Licensed under the Mozilla Public License, Version 2.0", "Licensed under the GNU Free Documentation License, version 3"]
    for text, labels in ((bsd, ["bsd"]), (mit, ["mit"]), (f"{mit}\n{'x ' * 30}\n{bsd}\n{mit}", ["mit", "bsd", "mit"]), *((t, []) for t in other),
                         *((text.replace(" ", "\n"), [label]) for label, text in licences.LICENSE_NOTICES)):
        words = licences.alnum_words(text.encode())
        assert [label for _, label, _ in index.matches(words, set(words))] == labels


def test_every_block_that_reaches_the_threshold_is_found():
    # Made-up notices over few words, so that many texts come close.
    rng = np.random.default_rng(7)
    letters = np.array(list("abcdefghijkl"))
    notices = [(str(i), " ".join(rng.choice(letters, n))) for i, n in enumerate((1, 3, 4, 5, 6, 8, 9, 12))]
    index = licences.NoticeIndex(notices, {w.encode(): int(rng.integers(9)) for w in letters}, 0.8)
    for _ in range(400):
        words = [w.encode() for w in rng.choice(letters, rng.integers(0, 25))]
        expected = set()
        for label, notice in notices:
            wanted, width = set(notice.encode().split()), -(-len(notice.split()) * 5 // 4)
            if any(5 * len(wanted & set(words[at:at + width])) >= 4 * len(wanted) for at in range(len(words))):
                expected.add(label)
        assert {label for _, label, _ in index.matches(words, set(words))} == expected


def test_rare_toxic_words_count_in_any_corpus():
    found = []
    for size in (1, 10, 1000):
        # Uses, words, words used once and words used twice, of ordinary and of toxic texts.
        totals = np.array([[800_000, 100_000, 60_000, 15_000], [100_000, 30_000, 18_000, 4_000]]) * size
        found.append(toxicity.word_evidence(np.array([[0, 0, 40, 1], [5, 1, 5, 0]]), totals).tolist())
    assert found[0][0] > 0.7 and found[0][1:] == [0, 0, 0]
    assert np.allclose(found, found[0])


def test_calibration_leaves_all_other_labelled_texts_to_the_counts(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "CALIBRATION_TEXTS", 20)
    counted = []
    count = toxicity.count_continuations
    monkeypatch.setattr(toxicity, "count_continuations", lambda labelled: counted.append(labelled.count()) or count(labelled))
    docs = spark.range(1000).select(F.col("id").alias("doc_id"), F.lit("a b").alias("text"))
    toxicity.learn_toxicity(docs, docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic")))
    assert 960 <= counted[0] < 1000


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(8)
    # Made-up insults among made-up words.
    def text(toxic):
        words = [f"w{rng.randrange(300)}" for _ in range(80)]
        return " ".join(words[:40] + ["zork", "blargh"] * toxic + words[40:])
    rows = [(i, text(i % 5 == 0), int(i % 5 == 0)) for i in range(1200)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(None, "x"), (5000, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows[:800]] + [(1, None), (None, 1)], "doc_id long, toxic int")
    model = toxicity.learn_toxicity(docs, labels)
    scores = {r.doc_id: r.s for r in toxicity.score_toxicity(docs, model, output="s").collect()}
    right = [(scores[i] >= 0.3) == bool(y) for i, _, y in rows[800:]]
    assert np.mean(right) > 0.97 and scores[5000] == min(scores.values())


def test_toxic_words_keep_their_own_counts(spark):
    # Made-up insults, each used in few texts, among more different words than a table of fixed size could tell apart.
    rows = [(i, " ".join([f"w{i // 2}x{j}" for j in range(2000)] + [f"zork{i // 20 % 10}"] * (i % 4 == 0)), int(i % 4 == 0)) for i in range(800)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string").repartition(8)
    model = toxicity.learn_toxicity(docs, spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id long, toxic int"))
    asked = spark.createDataFrame([(i, f"zork{i}") for i in range(10)] * 2 + [(10, "w1x1"), (11, None)], "n int, text string")
    found = toxicity.add_evidence(asked, model, "text", "e").collect()
    assert len(found) == 22 and all((r.e > 0.5) == (r.n < 10) for r in found)


def test_languages_of_held_out_texts(spark):
    folder = os.environ["TEST_DATA_DIR"] + "/sf0.01/documents.parquet"
    docs = spark.read.parquet(folder).select("doc_id", "text", "lang").where("lang is not null and text is not null")
    model = language_id.learn_languages(docs.where("doc_id % 3 <> 0"))
    found = docs.where("doc_id % 3 = 0").select("lang", language_id.identify_language("text", model).alias("f")).collect()
    assert np.mean([r.lang == r.f.lang for r in found]) > 0.97
    odd = spark.createDataFrame([(None,), ("",), ("12 !",)], "text string")
    assert {tuple(r.f) for r in odd.select(language_id.identify_language("text", model).alias("f")).collect()} == {("und", 0.0, False)}


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert near_duplicates.near_duplicate_groups(none).count() == 0
    assert repeated_passages.remove_repeated_passages(none).count() == 0
    assert licences.scan_licenses(none).count() == 0
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.score_toxicity(none, toxicity.learn_toxicity(none, labels)).count() == 0
    languages = none.withColumn("lang", F.lit(None).cast("string"))
    assert none.select(language_id.identify_language("text", language_id.learn_languages(languages))).count() == 0
