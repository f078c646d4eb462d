"""Judges addresses by a list of sites and folders: a blocked Bloom filter, then an exact hash join.

A rule names a host and the beginning of a path.  It fits the host itself and
all hosts below it, and the longest fitting rule decides.  The canonical form of
an address is its host in lower case and its path, so every rule that fits is a
part of it: from the start of one of the host's names to some place in the path.
The filter holds the listed hosts and the listed rules.  It tells which of these
parts may be listed; a join with the list then removes the false positives.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edpanel.llm.tables import join_counted, written
from edpanel.llm.words import span_hashes

#: Words of 32 bits in a block of the filter; an entry sets one bit in each.
BLOCK_WORDS = 8
#: The filter has at most 2**BLOCK_BITS blocks (8 MB).  Longer lists let more false positives through to the join.
BLOCK_BITS = 18
#: Entries for each block of a filter below that size.
BLOCK_ENTRIES = 8

_SALTS = np.arange(1, 2 * BLOCK_WORDS, 2, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
_HOST_ENTRY = np.uint64(0x5851F42D4C957F2D)


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty for an address without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _entries(hashes: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The block of each hash, and the bit that it sets in each of the block's words."""
    places = (hashes[:, None] * _SALTS) >> np.uint64(59)
    return (hashes >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(hashes), np.int64), np.uint32(1) << places.astype(np.uint32)


def _listed(blocks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash may be in the filter."""
    at, wanted = _entries(hashes, len(blocks).bit_length() - 1)
    return ((blocks[at] & wanted) == wanted).all(1)


def build_filter(rules: DataFrame) -> np.ndarray:
    """The filter's blocks for rules (host, path); the driver gets one row for each block that holds something."""
    wanted = 2 * rules.count() // BLOCK_ENTRIES
    bits = min(BLOCK_BITS, wanted.bit_length())
    names = [f"word_{i}" for i in range(BLOCK_WORDS)]

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = []
            for host, path in zip(*(c.cast(pa.binary()).to_pylist() for c in batch.columns)):
                spans = span_hashes(np.frombuffer(host + path, dtype=np.uint8))
                ends = np.array([len(host), len(host) + len(path)])
                hashes.append(spans(np.zeros(2, np.int64), ends) ^ np.array([_HOST_ENTRY, 0], np.uint64))
            if hashes:
                at, words = _entries(np.concatenate(hashes), bits)
                yield pa.RecordBatch.from_arrays([pa.array(at), *(pa.array(w.astype(np.int64)) for w in words.T)], ["block", *names])

    held = (rules.select("host", "path").mapInArrow(enter, ", ".join(f"{n} long" for n in ["block", *names]))
            .groupBy("block").agg(*(F.bit_or(n).alias(n) for n in names)).toArrow())
    blocks = np.zeros((1 << bits, BLOCK_WORDS), dtype=np.uint32)
    blocks[held["block"].to_numpy()] = np.stack([held[n].to_numpy() for n in names], 1).astype(np.uint32)
    return blocks


def possible_rules(host: bytes, path: bytes, blocks: np.ndarray) -> list[bytes]:
    """The parts of a canonical address that the filter lets pass as rules."""
    address = host + path
    spans = span_hashes(np.frombuffer(address, dtype=np.uint8))
    names = np.array([0, *(i + 1 for i, c in enumerate(host) if c == 46)])
    # Only the names of listed hosts are tried with every beginning of the path.
    names = names[_listed(blocks, spans(names, np.full(len(names), len(host))) ^ _HOST_ENTRY)]
    # Rules are whole characters, so none ends before a byte that continues one.
    ends = len(host) + np.flatnonzero(np.frombuffer(path + b"/", dtype=np.uint8) >> 6 != 2)
    return [address[name:end] for name in names.tolist()
            for end in ends[_listed(blocks, spans(np.full(len(ends), name), ends))].tolist()]


def judge_urls(pages: DataFrame, rules: DataFrame, key: str = "page_id", url: str = "url", default: str = "allow") -> DataFrame:
    """(key, host, path, rule, verdict) for each row of `pages`.

    `rules` has the columns host (lower case), path and verdict; ``org`` with ``/fr/`` fits every
    page below /fr/ on hosts that end in .org.  The longest fitting rule gives the
    verdict; without one `rule` is null and the verdict is `default`.  Where a list
    names a rule twice, the verdict that sorts last stands (``block`` over ``allow``).  Rules with a null, without
    a host, or with a path that neither is empty nor begins with ``/`` fit nothing.
    A null url, or one without ``://``, has an empty host and path, which no rule fits.
    Repeated rows are kept, and other columns are left out.
    """
    rules = (rules.where("host <> '' and (path = '' or path like '/%') and verdict is not null")
             .groupBy("host", "path").agg(F.max("verdict").alias("verdict")))
    blocks = build_filter(rules)

    def look_up(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        return pa.array([possible_rules(host, path, blocks) for host, path in
                         zip(hosts.cast(pa.binary()).to_pylist(), paths.cast(pa.binary()).to_pylist())],
                        pa.list_(pa.binary())).cast(pa.list_(pa.string()))

    addresses = pages.select(F.col(key).alias("key"), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    addresses = written(addresses.withColumn("possible", F.arrow_udf(look_up, "array<string>")("host", "path"))
                        .withColumn("row", F.monotonically_increasing_id()), "addresses")
    possible = addresses.select("row", F.explode("possible").alias("rule"))
    listed = rules.select(F.concat("host", "path").alias("rule"), "verdict")
    used = written(possible.groupBy("rule").agg(F.count("*").alias("uses")).join(listed, "rule"), "used-rules")
    longest = F.max_by(F.struct("rule", "verdict"), F.length("rule"))
    found = join_counted(possible, used, "rule", "uses").groupBy("row").agg(longest.alias("found"))
    return (addresses.join(found, "row", "left")
            .select(F.col("key").alias(key), "host", "path", "found.rule", F.coalesce("found.verdict", F.lit(default)).alias("verdict")))
