"""Finds benchmark passages in training documents with suffix arrays over the documents.

Each Arrow batch of documents is a shard.  Its suffixes are sorted by their
words, every suffix of every benchmark item is looked up by binary search, and
each hit is extended to the longest verbatim match.  A suffix that leaves the
benchmark's vocabulary before a window is full can't match, so only the other
suffixes are sorted.
"""

from __future__ import annotations

from bisect import bisect_left
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edpanel.llm.tables import free_name
from edpanel.llm.words import alnum_words

#: Benchmark text that a pass over the documents carries to each task.
PASS_BYTES = 8 << 20

MATCHES = "struct<n_words:bigint,matches:array<struct<start:int,length:int,item:string>>>"


class BenchmarkIndex:
    """Benchmark items as word numbers, packed so that bytes sort like words."""

    def __init__(self, items: list[tuple[str, bytes]], window: int):
        self.numbers: dict[bytes, int] = {}
        self.items = []
        for item, text in items:
            words = alnum_words(text)
            if words:
                packed = np.array([self.numbers.setdefault(w, len(self.numbers) + 1) for w in words], dtype=">u4")
                self.items.append((item, packed.tobytes(), min(window, len(words))))
        self.shortest = min((width for _, _, width in self.items), default=window)
        self.longest = max((len(packed) // 4 for _, packed, _ in self.items), default=0)


def shard_matches(texts: list[bytes], index: BenchmarkIndex) -> tuple[list[int], list[list[dict]]]:
    """For each text its number of words, and its longest matches with benchmark items."""
    numbers, counts = [], []
    for text in texts:
        words = alnum_words(text)
        counts.append(len(words))
        numbers += map(index.numbers.get, words, repeat(0))
        numbers.append(0)
    found: list[list[dict]] = [[] for _ in texts]
    known = np.array(numbers, dtype=">u4")
    packed = known.tobytes()
    first_word = np.cumsum([0, *(n + 1 for n in counts)])
    outside = np.flatnonzero(known == 0)
    runs = outside[np.searchsorted(outside, np.arange(len(known)))] - np.arange(len(known)) if len(known) else outside
    starts = np.flatnonzero(runs >= index.shortest)
    reach = 4 * np.minimum(runs[starts], index.longest)
    suffixes = sorted(zip((packed[4 * s:4 * s + r] for s, r in zip(starts.tolist(), reach.tolist())), starts.tolist()))
    keys = [suffix for suffix, _ in suffixes]
    for item, words, width in index.items:
        for at in range(0, len(words) - 4 * width + 1, 4):
            window = words[at:at + 4 * width]
            for i in range(bisect_left(keys, window), len(keys)):
                suffix, start = suffixes[i]
                if not suffix.startswith(window):
                    break
                if at and packed[4 * start - 4:4 * start] == words[at - 4:at] and start:
                    continue  # part of the match that began a word earlier
                length = width
                while suffix[4 * length:4 * length + 4] == words[at + 4 * length:at + 4 * length + 4] != b"":
                    length += 1
                doc = int(np.searchsorted(first_word, start, side="right")) - 1
                found[doc].append({"start": start - int(first_word[doc]), "length": length, "item": item})
    return counts, found


def covered_words(matches: Column) -> Column:
    """How many words an array of (start, length, ...) covers; overlaps count once."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("total"))

    def add(state: Column, match: Column) -> Column:
        end = F.greatest(state["end"], match["start"] + match["length"])
        return F.struct(end.alias("end"),
                        (state["total"] + end - F.greatest(state["end"], match["start"])).alias("total"))

    return F.aggregate(F.array_sort(matches), start, add, lambda state: state["total"])


def _matches(text: str, index: BenchmarkIndex) -> Column:
    def match(texts: pa.Array) -> pa.Array:
        counts, matches = shard_matches([t or b"" for t in texts.cast(pa.binary()).to_pylist()], index)
        kinds = pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32()), ("item", pa.string())]))
        return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(matches, kinds)], ["n_words", "matches"])

    return F.arrow_udf(match, MATCHES)(F.col(text))


def find_benchmark_matches(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                           item_text: str = "text", window: int = 10, output: str = "contamination") -> DataFrame:
    """Add a column (n_words, matches, n_hit) with each document's verbatim benchmark matches.

    A match has at least `window` words, or all words of an item with fewer; it
    gives its first word, its length and the item.  Words are runs of letters
    and digits in lower case.  Null and empty texts have no words and match
    nothing; items without words are ignored.  Rows, repeated ones included,
    are kept.  The benchmark goes to the tasks in passes of about PASS_BYTES
    (one pass for ordinary benchmarks), whatever its size.
    """
    items = benchmark.select(F.coalesce(F.col(item).cast("string"), F.lit("")).alias("item"),
                             F.encode(F.coalesce(F.col(item_text), F.lit("")), "UTF-8").alias("text"))
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = size // PASS_BYTES + 1
    found = None
    for k in range(passes):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == k).collect()
        index = BenchmarkIndex(sorted((r["item"], bytes(r["text"])) for r in rows), window)
        docs = docs.withColumn(output, _matches(text, index))
        if found is not None:
            docs = docs.withColumn(output, F.struct(F.col(output)["n_words"].alias("n_words"), F.concat(
                F.col(output)["matches"], F.col(found)["matches"]).alias("matches"))).drop(found)
        if k + 1 < passes:
            found = free_name(docs, f"{output}_{k}")
            docs = docs.withColumnRenamed(output, found)
    return docs.withColumn(output, F.col(output).withField("n_hit", covered_words(F.col(output)["matches"])))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents without any benchmark match, with their columns unchanged."""
    output = free_name(docs, "contamination")
    found = find_benchmark_matches(docs, benchmark, output=output, **options)
    return found.where(F.col(output)["n_hit"] == 0).drop(output)
