"""Removes passages that an earlier document holds word for word.

A passage is a window of consecutive words.  Half as many words make a block,
and each document's reference blocks are those of its rolling blocks whose hash is the
smallest of all that start in some stretch of half a window.  A window always
holds such a block, and equal windows hold the same one, so documents need to
be looked at only around blocks that they share.  There, every window is looked
up exactly, and overlapping hits join into maximal repeats.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edpanel.llm.tables import free_name, written
from edpanel.llm.words import mix, powers, window_hashes, word_hashes

WINDOW_WORDS = 50

_WORDS = re.compile(rb"[^\x09-\x0d\x20]+")
PRINT = "struct<n_words:int,words_a:bigint,words_b:bigint,blocks:array<bigint>>"


def _sequence(words: np.ndarray) -> tuple[int, int]:
    """128 bits that identify a word sequence."""
    up, _ = powers(len(words))
    sums = np.array([(words * up).sum(dtype=np.uint64), (mix(words + np.uint64(7)) * up).sum(dtype=np.uint64)])
    return tuple(sums.view(np.int64).tolist())


def reference_blocks(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all rolling blocks, and the positions of the reference blocks among them."""
    width = window // 2
    rolling = window_hashes(words, width)
    span = window - width + 1
    if len(rolling) < span:
        return rolling, np.zeros(0, dtype=np.int64)
    lowest = np.lib.stride_tricks.sliding_window_view(rolling, span).argmin(1)
    return rolling, np.unique(lowest + np.arange(len(lowest)))


def _keep_words(data: bytes, removed: np.ndarray, layout: bool) -> bytes:
    if not layout:
        return b" ".join(w for w, gone in zip(data.split(), removed) if not gone)
    if not removed.any():
        return data
    # Each word goes with the white space after it.
    starts = np.array([m.start() for m in _WORDS.finditer(data)] + [len(data)])
    edges = np.flatnonzero(np.diff(removed, prepend=True, append=True))
    return b"".join(data[starts[a]:starts[b]] for a, b in zip(edges[::2], edges[1::2])).rstrip()


def remove_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW_WORDS,
                             layout: bool = True, output: str = "deduplicated") -> DataFrame:
    """Add a column (text, n_words, n_removed) without the words that an earlier document has as well.

    A word goes if a window of `window` consecutive words covers it that also
    stands in a document with a smaller key.  Windows are judged on the
    texts as given, not on what is left of them.  With `layout` the remaining words
    keep the white space after them, otherwise one space joins them.  A null text has no words
    and becomes empty.  Rows are kept; those with one key don't affect each other, and a null key
    neither loses words nor makes others lose them.
    """
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).where("id is not null and text is not null")

    def describe(texts: pa.Array) -> pa.Array:
        found = []
        for data in texts.cast(pa.binary()).to_pylist():
            words = word_hashes(data)
            rolling, places = reference_blocks(words, window)
            found.append((len(words), *_sequence(words), np.unique(rolling[places]).view(np.int64)))
        columns = list(zip(*found)) or [(), (), (), ()]
        return pa.StructArray.from_arrays(
            [pa.array(columns[0], pa.int32()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.int64()),
             pa.array(columns[3], pa.list_(pa.int64()))], ["n_words", "words_a", "words_b", "blocks"])

    prints = written(rows.select("id", F.arrow_udf(describe, PRINT)("text").alias("p")).select("id", "p.*")
                     .where(f"n_words >= {window}"), "passage-prints")
    # Equal texts: only the one with the smallest key is looked at, the others lose all words.
    same = ["words_a", "words_b"]
    sources = prints.groupBy(*same).agg(F.min("id").alias("least"))
    placed = prints.join(sources, same)
    copies = placed.where("id > least").select("id", "words_a", F.lit(-1).alias("start"))

    blocks = written(placed.where("id = least").select("id", F.explode("blocks").alias("block")), "blocks")
    shared = blocks.groupBy("block").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    near = blocks.join(shared.select("block"), "block").groupBy("id").agg(F.collect_set("block").alias("blocks"))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, blocks = batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist(), batch.column(2)
            for i, data in enumerate(texts):
                words = word_hashes(data)
                rolling, places = reference_blocks(words, window)
                wanted = np.array(blocks[i].as_py(), dtype=np.int64).view(np.uint64)
                hits = places[np.isin(rolling[places], wanted)]
                whole = window_hashes(words, window)
                steps = np.zeros(len(whole) + 1, dtype=np.int64)
                np.add.at(steps, np.maximum(0, hits - (window - window // 2)), 1)
                np.add.at(steps, np.minimum(len(whole), hits + 1), -1)
                starts = np.flatnonzero(np.cumsum(steps[:-1]) > 0)
                if len(starts):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(starts), ids[i])), pa.array(np.full(len(starts), _sequence(words)[0])),
                         pa.array(starts.astype(np.int32)), pa.array(whole[starts].view(np.int64))],
                        ["id", "words_a", "start", "passage"])

    looked_up = written(rows.join(near, "id").select("id", "text", "blocks")
                        .mapInArrow(windows, "id long, words_a long, start int, passage long"), "passages")
    first = looked_up.groupBy("passage").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    repeats = looked_up.join(first, "passage").where("id > low").select("id", "words_a", "start")
    removals = (repeats.unionAll(copies).groupBy("id")
                .agg(F.collect_list(F.struct("words_a", "start")).alias("removals")))

    def remove(texts: pa.Array, removals: pa.Array) -> pa.Array:
        kept, totals, gone = [], [], []
        for i, data in enumerate(texts.cast(pa.binary()).to_pylist()):
            data = data or b""
            if not removals[i].is_valid:
                words = data.split()
                kept.append(data if layout else b" ".join(words))
                totals.append(len(words))
                gone.append(0)
                continue
            words = word_hashes(data)
            found = removals[i].values
            starts = found.field("start").to_numpy()[found.field("words_a").to_numpy() == _sequence(words)[0]]
            steps = np.zeros(len(words) + 1, dtype=np.int64)
            if (starts < 0).any():
                steps[0] = 1
            else:
                np.add.at(steps, starts, 1)
                np.add.at(steps, starts + window, -1)
            removed = np.cumsum(steps[:-1]) > 0
            kept.append(_keep_words(data, removed, layout))
            totals.append(len(words))
            gone.append(int(removed.sum()))
        return pa.StructArray.from_arrays([pa.array(kept, pa.binary()).cast(pa.string()), pa.array(totals, pa.int64()), pa.array(gone, pa.int64())],
                                          ["text", "n_words", "n_removed"])

    removal_key, removal_list = free_name(docs, f"{output}_key"), free_name(docs, f"{output}_removals")
    removals = removals.select(F.col("id").alias(removal_key), F.col("removals").alias(removal_list))
    clean = F.arrow_udf(remove, "struct<text:string,n_words:bigint,n_removed:bigint>")
    return (docs.join(removals, docs[key] == removals[removal_key], "left")
            .withColumn(output, clean(F.col(text), F.col(removal_list))).drop(removal_key, removal_list))
