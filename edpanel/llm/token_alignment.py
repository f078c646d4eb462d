"""Aligns the tokens of two tokenizers over the same text.

Where a token of each tokenizer ends at the same byte, the text can be cut; the
tokens between two cuts form a group, and all pairs across a group are links.
Both tokenizers begin a token at a single space between two words and join nothing across
it, so a text is as good as its words.  Words come again and again: each is tokenised and aligned
once and remembered, and new words are worked out many at a time.

Links are then weighed by how many documents hold the same pair of ids linked.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from edpanel.llm.byte_pairs import SPLIT_PATTERN, BytePairCodec, byte_alphabet
from edpanel.llm.tables import free_name, join_counted, written

#: Bytes of word alignments that a process remembers, about; beyond that, words that haven't come again lately are dropped.
MEMO_BYTES = 24 << 20
#: In groups with more links than this, repeated ids are counted before they are paired.
LARGE_GROUP = 1 << 10
#: Characters of new words that are tokenised together, about.
PART_CHARS = 1 << 18
#: Bytes of text after which a batch of results is handed on.
BATCH_BYTES = 1 << 20

_WORD_GAP = re.compile(r" (?<=\S )(?=\S)")
_NO_GAP = re.compile(r"(?!)")
ALIGNED = "n_a long, n_b long, n_groups long, links array<struct<pair:bigint,times:bigint>>, groups string"


@dataclass(slots=True, eq=False)
class Word:
    n_a: int
    n_b: int
    groups: str  # each followed by a semicolon
    n_groups: int
    links: bytes  # pairs of ids as numbers (int64); a pair may come again
    times: bytes  # how many links each of them stands for


def _counted_ids(ids: np.ndarray, sizes: np.ndarray, large: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids with how often they occur, and how many each group has; repeated ids are joined in large groups only."""
    if not large.any():
        return ids, np.ones(len(ids), np.int64), sizes
    groups = np.split(ids, np.cumsum(sizes)[:-1])
    counted = [np.unique(g, return_counts=True) if is_large else (g, np.ones(len(g), np.int64)) for g, is_large in zip(groups, large)]
    return *(np.concatenate(part) for part in zip(*counted)), np.array([len(g) for g, _ in counted])


class Aligner:
    """A byte-level vocabulary (a) and a piece model (b), with the words met lately."""

    def __init__(self, byte_model: str, piece_model: bytes):
        vocabulary, alphabet = json.loads(byte_model)["model"]["vocab"], byte_alphabet()
        special = {t["content"] for t in json.loads(byte_model)["added_tokens"]}
        ranks = {bytes(alphabet[c] for c in token): i for token, i in vocabulary.items() if token not in special}
        # Ids follow the order of the merges, so they serve as ranks.
        self.bytes = tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        names = [self.pieces.id_to_piece(i) for i in range(self.pieces.vocab_size())]
        self.piece_bytes = [bytes([int(name[3:5], 16)]) if self.pieces.is_byte(i) else name.replace("▁", " ").encode()
                            for i, name in enumerate(names)]
        self.sizes_a = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, i in ranks.items():
            self.sizes_a[i] = len(token)
        self.sizes_b = np.array([len(p) for p in self.piece_bytes])
        # A model whose pieces go on after a space has to see each text whole.
        self.gap = _NO_GAP if any(" " in p.decode(errors="ignore").lstrip(" ") for p in self.piece_bytes) else _WORD_GAP
        count = max(len(self.sizes_a), len(self.sizes_b))
        self.comma, self.bar, self.semicolon = (np.array([f"{i}{mark}" for i in range(count)], dtype=object) for mark in ",|;")
        #: None stands for a word that the pieces don't give back.
        self.known: dict[str, Word | None] = {}
        self.older: dict[str, Word | None] = {}
        self.known_bytes = 0
        self.byte_model = byte_model

    def align_words(self, a: np.ndarray, b: np.ndarray, sizes: np.ndarray) -> Iterator[Word]:
        """Groups and links of words, given as the ids of both sides and each word's bytes, all worked out together."""
        # Both sides of every word cover the same bytes, so ends can be compared across the whole row of words.
        ends_a, ends_b = np.cumsum(self.sizes_a[a]), np.cumsum(self.sizes_b[b])
        is_end = np.zeros((2, int(ends_a[-1]) + 1), dtype=bool)
        is_end[0, ends_a], is_end[1, ends_b] = True, True
        last_a, last_b = is_end[1, ends_a], is_end[0, ends_b]
        until_a, until_b = np.flatnonzero(last_a) + 1, np.flatnonzero(last_b) + 1  # by group
        n_a, n_b = np.diff(until_a, prepend=0), np.diff(until_b, prepend=0)

        listed = np.empty(len(a) + len(b), dtype=object)
        listed[np.arange(len(a)) + np.repeat(until_b - n_b, n_a)] = np.where(last_a, self.bar[a], self.comma[a])
        listed[np.arange(len(b)) + np.repeat(until_a, n_b)] = np.where(last_b, self.semicolon[b], self.comma[b])
        listed = listed.tolist()

        large = n_a * n_b > LARGE_GROUP
        ids_a, times_a, n_a = _counted_ids(a, n_a, large)
        ids_b, times_b, n_b = _counted_ids(b, n_b, large)
        n_links = n_a * n_b
        link_ends = np.cumsum(n_links)
        place, width = np.arange(link_ends[-1]) - np.repeat(link_ends - n_links, n_links), np.repeat(n_b, n_links)
        x = np.repeat(np.cumsum(n_a) - n_a, n_links) + place // width
        y = np.repeat(np.cumsum(n_b) - n_b, n_links) + place % width
        links, times = (ids_a[x] << 32 | ids_b[y]).tobytes(), (times_a[x] * times_b[y]).tobytes()

        word_ends = np.cumsum(sizes)
        until = [np.searchsorted(ends, word_ends, side="right") for ends in (ends_a, ends_b, ends_a[last_a])]
        counts = zip(*(np.diff(ends, prepend=0).tolist() for ends in until))
        first = first_link = 0
        for (in_a, in_b, in_groups), link in zip(counts, (8 * link_ends[until[2] - 1]).tolist()):
            end = first + in_a + in_b
            yield Word(in_a, in_b, "".join(listed[first:end]), in_groups, links[first_link:link], times[first_link:link])
            first, first_link = end, link

    def _byte_tokens(self, text: str) -> np.ndarray:
        try:
            return self.bytes.encode_to_numpy(text)
        except ValueError:
            # The encoder's pattern search can't take very long runs of white space.
            codec = BytePairCodec(self.byte_model)
            codec.special = None
            return np.frombuffer(codec.encode(text), dtype=np.int32)

    def _learn(self, words: list[str]) -> None:
        """Tokenise and align new words as one text, or in halves if the pieces don't give it back."""
        text = " ".join(words)
        b = self.pieces.encode(text)
        if b"".join(map(self.piece_bytes.__getitem__, b)) == b" " + text.encode():
            sizes = np.array([len(word.encode()) + 1 for word in words])
            found = self.align_words(self._byte_tokens(" " + text).astype(np.int64), np.array(b), sizes)
            for word, aligned in zip(words, found):
                self.known[word] = aligned
                self.known_bytes += 400 + len(word) + len(aligned.groups) + 2 * len(aligned.links)
        elif len(words) == 1:
            self.known[text] = None
            self.known_bytes += 400 + len(text)
        else:
            self._learn(words[:len(words) // 2])
            self._learn(words[len(words) // 2:])

    def _recall(self, words: Iterable[str]) -> None:
        """See to it that all these words are known."""
        if self.known_bytes > MEMO_BYTES // 2:
            self.known, self.older, self.known_bytes = {}, self.known, 0
        new, chars = [], 0
        for word in words:
            if word in self.known:
                continue
            if word in self.older:
                aligned = self.known[word] = self.older[word]
                self.known_bytes += 400 + len(word) + (len(aligned.groups) + 2 * len(aligned.links) if aligned else 0)
                continue
            if word[:1].isspace() or word[-1:].isspace():
                # White space at a text's edge would join with the space before the next word.
                self._learn([word])
                continue
            new.append(word)
            chars += len(word)
            if chars > PART_CHARS:
                self._learn(new)
                new, chars = [], 0
        if new:
            self._learn(new)

    def align(self, texts: list[str]) -> Iterator[tuple[int, int, int, np.ndarray, np.ndarray, str]]:
        """For each text its numbers of tokens and groups, its distinct links with their times, and its groups."""
        rows = [self.gap.split(text) if text else [] for text in texts]
        self._recall(dict.fromkeys(chain.from_iterable(rows)))
        for row in rows:
            met = [self.known[word] for word in row]
            if None in met:
                met = []
            links, places = np.unique(np.frombuffer(b"".join([w.links for w in met]), np.int64), return_inverse=True)
            times = np.zeros(len(links), np.int64)
            np.add.at(times, places, np.frombuffer(b"".join([w.times for w in met]), np.int64))
            yield (sum([w.n_a for w in met]), sum([w.n_b for w in met]), sum([w.n_groups for w in met]), links, times,
                   "".join([w.groups for w in met])[:-1])


_loaded: dict[int, Aligner] = {}


def _aligner(byte_model: str, piece_model: bytes, digest: int) -> Aligner:
    """The aligner that this process keeps between tasks; one at a time."""
    if digest not in _loaded:
        _loaded.clear()
        _loaded[digest] = Aligner(byte_model, piece_model)
    return _loaded[digest]


def _aligned_batch(aligner: Aligner, keys: pa.Array, texts: pa.Array) -> pa.RecordBatch:
    *counts, pairs, times, groups = zip(*aligner.align([text or "" for text in texts.to_pylist()]))
    links = pa.StructArray.from_arrays([pa.array(np.concatenate(pairs)), pa.array(np.concatenate(times))], ["pair", "times"])
    ends = np.cumsum([0, *map(len, pairs)])
    return pa.RecordBatch.from_arrays(
        [keys, *(pa.array(c, pa.int64()) for c in counts), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), links), pa.array(groups, pa.string())],
        ["key", "n_a", "n_b", "n_groups", "links", "groups"])


def align_tokens(docs: DataFrame, byte_model_path: str, piece_model_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_a, n_b, n_groups, links, groups) for each row: how two tokenizers' tokens of its text correspond.

    The byte-level vocabulary (JSON) tokenises a space and the text, the piece model the
    text, before which it puts a space itself.  `groups` lists each group's token ids as
    ``a1,a2|b1;a3|b2``, and `links` says how many links (times) have each pair of ids, numbered a * 2**32 + b.
    A text that is null or empty, or that the pieces don't give back byte by byte, has no tokens.
    Repeated rows are kept, and other columns are left out.
    """
    with open(byte_model_path, encoding="utf-8") as byte_file, open(piece_model_path, "rb") as piece_file:
        byte_model, piece_model = byte_file.read(), piece_file.read()
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    digest = hash((byte_model, piece_model))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(byte_model, piece_model, digest)
        for batch in batches:
            keys, texts = batch.columns
            sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(), dtype=np.int64)
            start = 0
            while start < len(texts):
                end = max(start + 1, int(np.searchsorted(sizes, BATCH_BYTES + (sizes[start - 1] if start else 0))))
                yield _aligned_batch(aligner, keys[start:end], texts[start:end])
                start = end

    schema = StructType([StructField("key", rows.schema["key"].dataType), *StructType.fromDDL(ALIGNED)])
    return rows.mapInArrow(align, schema).withColumnRenamed("key", key)


def weigh_links(aligned: DataFrame) -> DataFrame:
    """Replace `links` by their number and weight: n_links, n_best and count_sum.

    A pair's weight is how many rows hold it.  `count_sum` adds up the weights of a row's
    links, and `n_best` counts the links whose pair weighs most among all pairs with the same first id, ties included.
    """
    row = free_name(aligned, "row")
    rows = written(aligned.withColumn(row, F.monotonically_increasing_id()), "aligned-rows")
    links = rows.select(F.col(row).alias("row"), F.inline("links"))
    first_id = F.shiftright("pair", 32).alias("first_id")
    weights = written(links.groupBy("pair").agg(F.count("*").alias("weight")).select("pair", first_id, "weight"), "pair-weights")
    # One row for each id of the first vocabulary.
    greatest = weights.groupBy("first_id").agg(F.max("weight").alias("greatest"))
    judged = weights.join(F.broadcast(greatest), "first_id").select("pair", "weight", (F.col("weight") == F.col("greatest")).alias("is_best"))
    weighed = (join_counted(links, judged, "pair", "weight").groupBy(F.col("row").alias(row))
               .agg(F.sum("times").alias("n_links"), F.sum(F.when(F.col("is_best"), F.col("times")).otherwise(0)).alias("n_best"),
                    F.sum(F.col("times") * F.col("weight")).alias("count_sum")))
    sums = (F.coalesce(name, F.lit(0)).alias(name) for name in ("n_links", "n_best", "count_sum"))
    return rows.join(weighed, row, "left").select(*(c for c in aligned.columns if c != "links"), *sums)
