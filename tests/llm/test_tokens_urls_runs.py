"""Token alignment, URL lists and periodic runs against brute force on small made-up rows, odd ones included."""

import os
import random
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from edpanel.llm import jobs, repetitions, token_alignment, url_lists
from edpanel.llm.byte_pairs import byte_alphabet
from edpanel.llm.tables import free_name, join_counted
from edpanel.llm.words import mix

PIECES = os.path.join(os.environ["TOKENIZER_DIR"], jobs.PIECE_MODEL)


def _texts():
    """Made-up texts: words, code, other scripts, long stretches without spaces, and odd rows."""
    rng = random.Random(5)
    words = ["the", "unbelievable", "tokenizer", "naïve", "façade", "x=1;", "don't", "2024-01-01", "日本語のテキスト", "😀👍🏽", "  ", "\n\n", "\t", "Zürich"]
    texts = [" ".join(rng.choice(words) for _ in range(n)) for n in (1, 3, 30, 200)]
    return [*texts, None, "", " ", "a", "▁a", "<s> </s> <|endoftext|>", "\x00\x01", "é" * 300, "ab" * 5000, " " * 3000, "日本" * 700, texts[2], texts[2]]


def _brute_alignment(texts):
    """Groups by comparing every pair of token ends, with other encoders than the library uses."""
    alphabet = byte_alphabet()
    model = Tokenizer.from_file(jobs.vocabulary_path())
    model.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    found, held = [], Counter()
    for text in texts:
        text = text or ""
        a = [(t, bytes(alphabet[c] for c in model.id_to_token(t))) for t in model.encode(" " + text, add_special_tokens=False).ids] if text else []
        b = [(t, bytes([int(p[3:5], 16)]) if pieces.is_byte(t) else p.replace("▁", " ").encode())
             for t in pieces.encode(text) for p in [pieces.id_to_piece(t)]]
        if b"".join(x for _, x in b) != b" " + text.encode():
            a = b = []
        ends = [set(np.cumsum([len(x) for _, x in side]).tolist()) for side in (a, b)]
        groups, at = defaultdict(lambda: ([], [])), sorted(ends[0] & ends[1])
        for side, tokens in enumerate((a, b)):
            for (t, _), end in zip(tokens, np.cumsum([len(x) for _, x in tokens]).tolist()):
                groups[next(e for e in at if e >= end)][side].append(t)
        links = [(x, y) for own, other in groups.values() for x in own for y in other]
        held.update(set(links))
        found.append((len(a), len(b), ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups.values()), links))
    best = defaultdict(int)
    for (x, _), n in held.items():
        best[x] = max(best[x], n)
    return [(n_a, n_b, groups, len(links), sum(held[p] == best[p[0]] for p in links), sum(held[p] for p in links))
            for n_a, n_b, groups, links in found]


def test_token_alignment_matches_all_pairs_of_ends(spark):
    texts = _texts()
    docs = spark.createDataFrame([(i, t, "row") for i, t in enumerate(texts)], "row long, text string, links string")
    aligned = token_alignment.weigh_links(token_alignment.align_tokens(docs, jobs.vocabulary_path(), PIECES, key="row"))
    found = {r["row"]: (r.n_a, r.n_b, r.groups, r.n_links, r.n_best, r.count_sum) for r in aligned.collect()}
    assert [found[i] for i in range(len(texts))] == _brute_alignment(texts)
    empty = token_alignment.weigh_links(token_alignment.align_tokens(docs.limit(0), jobs.vocabulary_path(), PIECES, key="row"))
    assert empty.columns == ["row", "n_a", "n_b", "n_groups", "groups", "n_links", "n_best", "count_sum"] and not empty.count()


def test_long_texts_are_tokenised_like_short_ones(monkeypatch):
    with open(jobs.vocabulary_path(), encoding="utf-8") as a, open(PIECES, "rb") as b:
        aligner = token_alignment.Aligner(a.read(), b.read())
    text = " ".join(_texts()[3].split(" ") * 20)
    whole = repr(list(aligner.align([text, "a"])))
    monkeypatch.setattr(token_alignment, "PART_CHARS", 50)
    monkeypatch.setattr(token_alignment, "MEMO_BYTES", 0)
    monkeypatch.setattr(token_alignment, "LARGE_GROUP", 2)
    assert repr(list(aligner.align([text, "a"]))) == whole == repr(list(aligner.align([text, "a"])))
    [(n_a, n_b, n_groups, _, _, groups)] = aligner.align(["a" + "\n \t" * 300_000])
    assert n_a == n_groups == 900_001 and groups.startswith("257|")


def test_words_that_come_again_are_tokenised_once():
    with open(jobs.vocabulary_path(), encoding="utf-8") as a, open(PIECES, "rb") as b:
        models = a.read(), b.read()
    aligner, seen = token_alignment.Aligner(*models), []
    pieces = aligner.pieces
    aligner.pieces = SimpleNamespace(encode=lambda text: seen.append(text) or pieces.encode(text))
    list(aligner.align(["one word and one word more", "one word"]))
    assert seen == ["one word and more"]
    texts = ["one word and one word more", " edge  ", "more and more ", "\u2581 word", "one word"]
    found = [repr(row) for row in aligner.align(texts)]
    assert found == [repr(row) for text in texts for row in token_alignment.Aligner(*models).align([text])]


def test_url_rules_match_every_rule_in_turn(spark):
    rng = random.Random(2)
    hosts = ["net", "example.net", "a.example.net", "ample.net", "org", "x.org", "example.com", "EXAMPLE.com", "", "a..net", "münchen.org"]
    paths = ["", "/", "/en/", "/en", "/en/x", "/fr/a/b", "/de/é", "/en/?q=/de/", "#/en/", "?x=http://b.org/fr/"]
    urls = [f"{rng.choice(['http', 'https', ''])}://{h}{p}" for h in hosts for p in paths] + [None, "", "example.net/en/", "http:/example.net/"]
    rules = [*jobs.URL_RULES, ("example.com", "", "allow"), ("org", "/fr/", "block"), ("org", "/fr/a", "allow"), (None, "/", "block"), ("com", None, "block"),
             *((f"site{i}.org", f"/{i}/", "block") for i in range(300))]
    pages = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(urls)], "page_id long, url string, host string, verdict string")
    found = {r.page_id: tuple(r)[1:] for r in url_lists.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()}
    for i, url in enumerate(urls):
        rest = url.split("://", 1)[1] if url and "://" in url else ""
        address = rest.split("?")[0].split("#")[0]
        host, slash, path = address.partition("/")
        host, path = "".join(c.lower() if c.isascii() else c for c in host), slash + path
        fitting = [(len(h + p), h + p, v) for h, p, v in rules if h and p is not None and (host == h or host.endswith("." + h)) and path.startswith(p)]
        _, rule, verdict = max(fitting, default=(0, None, "allow"))
        assert found[i] == (host, path, rule, verdict), url


def test_filter_lets_all_entries_and_few_others_pass(spark):
    rules = spark.range(5000).select(F.concat(F.lit("h"), "id", F.lit(".org")).alias("host"), F.lit("/a/").alias("path"))
    blocks = url_lists.build_filter(rules)
    assert all(url_lists.possible_rules(b"www.h%d.org" % i, b"/a/b", blocks) for i in range(0, 5000, 7))
    assert sum(bool(url_lists.possible_rules(b"other%d.org" % i, b"/a/b", blocks)) for i in range(2000)) < 20


def test_counted_join_equals_plain_join(spark):
    rows = spark.range(1000).select("id", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 50).alias("key"))
    table = rows.groupBy("key").agg(F.count("*").alias("uses")).where("key <> 7")
    found = join_counted(rows, table, "key", "uses", most=10)
    assert sorted(found.select("id", "key", "uses").collect()) == sorted(rows.join(table, "key").select("id", "key", "uses").collect())
    assert free_name(rows, "ID") == "ID_"


def _brute_runs(words, shortest=12):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end + period - start >= max(shortest, 2 * period):
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def _word_lists():
    """Made-up sequences over few and many words, with cycles at their ends, and two classic ones rich and poor in squares."""
    rng = random.Random(9)
    rich, poor = [0, 1], [0]
    for _ in range(9):
        rich, poor = rich + rich[:round(len(rich) * 0.618)], poor + [1 - x for x in poor]
    yield from (rich, poor, [], [3], [1] * 11, [1] * 12, [1] * 500)
    for _ in range(400):
        words = [rng.randrange(rng.choice([1, 2, 4, 60])) for _ in range(rng.randrange(120))]
        at = rng.randrange(len(words) + 1)
        yield words[:at] + words[at:at + rng.randrange(1, 30)] * rng.randrange(4) + words[at:at + 9]


def test_runs_match_brute_force_however_words_arrive():
    rng = random.Random(1)
    for words in _word_lists():
        codes = mix(np.array(words, dtype=np.uint64) + np.uint64(1))
        expected = _brute_runs(words)
        assert repetitions.word_runs(codes) == expected
        finder, at = repetitions.RunFinder(), 0
        while at < len(codes):
            step = rng.choice([1, 2, 5, 40])
            finder.append(codes[at:at + step])
            at += step
        assert finder.runs() == expected


def test_repetitions_of_texts(spark):
    cycle = "a b c\u00a0c é "  # a no-break space parts no words
    texts = [None, "", " \n", "one two", cycle * 5 + "end", "x y " * 6, "x y " * 5 + "x", "w\t" * 40000]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r for r in docs.select("doc_id", repetitions.find_repetitions("text").alias("r")).select("doc_id", "r.*").collect()}
    assert [len(found[i].runs) for i in range(len(texts))] == [0, 0, 0, 0, 1, 1, 0, 1]
    assert [found[i].collapsed for i in range(len(texts))] == ["", "", "", "one two", "a b c\u00a0c é end", "x y", ("x y " * 6)[:21], "w"]
    assert tuple(found[4].runs[0]) == (0, 20, 4) and found[7].n_words == 40000
    row = jobs.repetitive_texts(docs).where("doc_id = 4").first()
    assert (row.start, row.length, row.period, row.exponent_milli) == (0, 20, 4, 5000)
    assert jobs.repetitive_texts(docs).where("doc_id = 3").first().start is None
