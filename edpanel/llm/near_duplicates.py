"""Near-duplicate documents: an exact Jaccard join on word shingles through parity sketches.

A document's set is its distinct 5-word shingles.  Each shingle flips one bit
of a sketch, so the Hamming distance of two sketches is a lower bound of the
sets' symmetric difference.  To find partners, shingles are also dealt by hash into
segments, each of which keeps the XOR of its shingles' hashes.  Sizes fall into bands, and a
band has more segments than two similar sets of it can differ in shingles, so they
agree in some segment.  Documents are joined on segments, and every candidate is
measured on its text.  A document also enters the band below if a smaller partner may lie there.

* Two sets might agree in empty segments only.  Then the filled segments of either are
  no more than the shingles they may differ in.  Sets like that are dealt once more by another hash,
  until one isn't.
* Of a set of 256 shingles or more only SEGMENTS segments are kept.  At the threshold about half of
  them agree, so none does with a chance below 1e-20, less than that of two equal shingle hashes.
* A line that many documents share fills common segments.  Documents that agree in such segments alone differ
  in all of their rare ones, so only those with few rare segments are compared there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edpanel.llm.components import connected_components
from edpanel.llm.tables import join_counted, written
from edpanel.llm.words import mix, window_hashes, word_hashes

SHINGLE_WORDS = 5
#: Documents are linked when 100 * shared >= PERCENT * all shingles of both.
PERCENT = 80
#: Segments that are kept of a set, in each of its bands.
SEGMENTS = 85
#: Shingles per segment in the largest set of a band.
SEGMENT_SHINGLES = 3
#: Similar sets differ in so many kept segments with a chance below 1e-14.
RARE_SEGMENTS = 54
#: A segment that more documents share is common.
COMMON_MEMBERS = 64
#: The low bits of a segment's key name its band and how often the set was dealt.
BAND_BITS, DEAL_BITS = 6, 4
DEAL_MASK = (1 << BAND_BITS + DEAL_BITS) - 1

#: 64-bit words of a sketch.
SKETCH_WORDS = 16

PRINT = "struct<n_shingles:bigint,set_a:bigint,set_b:bigint,segments:array<bigint>,sketch:array<bigint>>"
#: No two sets x and y with a larger distance are similar enough: |x - y| + |y - x| is at most
#: (100 - PERCENT) / PERCENT of the smaller set.
SKETCHES_ARE_NEAR = f"""{PERCENT} * ({" + ".join(f"bit_count(x.sketch[{i}] ^ y.sketch[{i}])" for i in range(SKETCH_WORDS))})
    <= {100 - PERCENT} * least(x.n, y.n) and 100 * least(x.n, y.n) >= {PERCENT} * greatest(x.n, y.n)"""


def shingles(text: bytes | None) -> np.ndarray:
    """Sorted hashes of the distinct shingles; a shorter text is one shingle, a text without words none."""
    words = word_hashes((text or b"").lower())
    return np.unique(window_hashes(words, min(SHINGLE_WORDS, max(1, len(words)))))


def _band_segments(band: int, found: np.ndarray) -> list[np.ndarray]:
    """Keys of the segments that hold something, for a set in a band of up to 2 << band shingles."""
    differences = (100 - PERCENT) * ((2 << band) - 1) // PERCENT
    if not differences:
        return []  # only equal sets are similar
    count = max(differences + 1, (2 << band) // SEGMENT_SHINGLES)
    values, keys = mix(found ^ np.uint64(0xA5A5A5A5A5A5A5A5)), []
    for deal in range(1 << DEAL_BITS):
        segment = ((mix(found + np.uint64(deal + 1)) >> np.uint64(32)) * np.uint64(count)) >> np.uint64(32)
        kept = np.flatnonzero(segment < SEGMENTS)
        order = kept[np.argsort(segment[kept], kind="stable")]
        held, starts = np.unique(segment[order], return_index=True)
        tag = np.uint64(deal << BAND_BITS | band)
        if len(held):
            parity = np.bitwise_xor.reduceat(values[order], starts)
            keys.append(mix(parity + held * np.uint64(0xD6E8FEB86659FD93)) & ~np.uint64(DEAL_MASK) | tag)
        if count > SEGMENTS or PERCENT * len(held) > (100 - PERCENT) * len(found):
            break
    return keys


def parity_segments(found: np.ndarray) -> np.ndarray:
    """Segment keys of a set in its own band and, if a partner may be there, in the band below."""
    band = len(found).bit_length() - 1
    keys = [np.zeros(0, np.uint64)]
    if band >= 0:
        keys += _band_segments(band, found)
    if band > 0 and len(found) * PERCENT <= 100 * ((1 << band) - 1):
        keys += _band_segments(band - 1, found)
    return np.concatenate(keys)


def parity_sketch(found: np.ndarray) -> np.ndarray:
    """One bit for each hash value of a shingle: whether an odd number of shingles has it."""
    bits = np.bincount((mix(found ^ np.uint64(0x5A5A5A5A5A5A5A5A)) % np.uint64(64 * SKETCH_WORDS)).astype(np.int64),
                       minlength=64 * SKETCH_WORDS) % 2
    return np.packbits(bits.astype(bool)).view(np.int64)


def _each(texts: pa.Array) -> Iterator[bytes | None]:
    """The texts one by one, so that a batch of long ones isn't held in memory twice."""
    return (text.as_py() for text in texts.cast(pa.binary()))


def _print(texts: pa.Array) -> pa.Array:
    found = []
    for text in _each(texts):
        own = shingles(text)
        signed = np.array([own.sum(dtype=np.uint64), mix(own).sum(dtype=np.uint64)]).view(np.int64)
        found.append((len(own), *signed.tolist(), parity_segments(own).view(np.int64),
                      parity_sketch(own)))
    columns = list(zip(*found)) or [()] * 5
    return pa.StructArray.from_arrays([*(pa.array(c, pa.int64()) for c in columns[:3]), *(pa.array(c, pa.list_(pa.int64())) for c in columns[3:])],
                                      ["n_shingles", "set_a", "set_b", "segments", "sketch"])


def _are_similar(a: pa.Array, b: pa.Array) -> pa.Array:
    found, last, one = [], None, None
    for x, y in zip(_each(a), _each(b)):
        if one is None or x != last:
            last, one = x, shingles(x)
        other = shingles(y)
        shared = len(np.intersect1d(one, other, assume_unique=True))
        found.append(100 * shared >= PERCENT * (len(one) + len(other) - shared) > 0)
    return pa.array(found, pa.bool_())


def _verified(pairs: DataFrame, rows: DataFrame) -> DataFrame:
    """The pairs (a, b) whose texts are similar enough, measured on all their shingles."""
    pairs = written(pairs, "candidates")
    involved = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    texts = written(rows.join(involved, "id"), "candidate-texts")
    similar = F.arrow_udf(_are_similar, "boolean")
    return (pairs.join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
            .join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
            .where(similar("text_a", "text_b")).select("a", "b"))


def _worth_comparing(members: DataFrame, groups: DataFrame, sets: DataFrame) -> DataFrame:
    """Members of segments that hold several components: one row each, with its sketch and its places in such segments.

    A place has the member's component and that of the segment's least key.
    Of common segments only those members stay whose other segments leave room for a partner.
    """
    placed = (members.where("members > 2").join(groups, "id", "left")
              .withColumn("component", F.coalesce("component", "id")))
    split = (placed.groupBy("segment").agg(F.min_by("component", "id").alias("main"), F.min("component").alias("low"),
                                           F.max("component").alias("high")).where("low < high").select("segment", "main"))
    deal = F.col("segment").bitwiseAND(DEAL_MASK).alias("deal")
    common = members.where(F.col("members") > COMMON_MEMBERS).groupBy("id", deal).agg(F.count("*").alias("common"))
    rare = F.expr(f"size(filter(segments, s -> (s & {DEAL_MASK}) = deal)) - common")
    crowded = (common.join(sets, "id").where((rare <= RARE_SEGMENTS) & (PERCENT * rare <= (100 - PERCENT) * F.col("n")))
               .select("id", "deal").distinct())
    open_rows = placed.join(split, "segment").where("id <> least").withColumn("deal", deal)
    is_common = F.col("members") > COMMON_MEMBERS
    kept = open_rows.where(~is_common).unionByName(open_rows.where(is_common).join(crowded, ["id", "deal"], "left_semi"))
    places = kept.groupBy("id").agg(F.collect_list(F.struct("segment", "component", "main")).alias("places"))
    return places.join(sets.select("id", "n", "sketch"), "id")


def _near_in_open_segments(open_members: DataFrame) -> DataFrame:
    """Pairs (a, b) of members in different components whose sketches don't rule them out.

    Two members meet in the least segment that both have a place in, so a pair comes once however many they share.
    """
    placed = (open_members.select("id", "n", "sketch", F.col("places.segment").alias("held"), F.explode("places").alias("place"))
              .select("id", "n", "sketch", "held", "place.*"))
    return (placed.where("component <> main").alias("x")
            .join(placed.alias("y"), F.expr(f"""x.segment = y.segment and x.component <> y.component
                  and (x.id < y.id or y.component = y.main) and {SKETCHES_ARE_NEAR}
                  and array_min(array_intersect(x.held, y.held)) = x.segment"""))
            .select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")))


def _near(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The distinct pairs (a, b) whose sketches don't rule them out."""
    sketch = F.struct("n", "sketch")
    return (pairs.distinct().join(sets.select(F.col("id").alias("b"), sketch.alias("y")), "b")
            .join(sets.select(F.col("id").alias("a"), sketch.alias("x")), "a")
            .where(SKETCHES_ARE_NEAR).select("a", "b").distinct())


def _with_chosen_members(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs of each segment's members with one of them, chosen by hash, that is in another component.

    Similar documents share many segments, so each meets many others of its group here.
    """
    placed = members.where("members > 2").join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    order = F.xxhash64("id", "segment")
    chosen = placed.groupBy("segment").agg(F.min_by("id", order).alias("other"), F.min_by("component", order).alias("others"))
    return placed.join(chosen, "segment").where("component <> others").select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b"))


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_shingles, component) for each row: the smallest key reachable by links.

    Documents with equal sets are linked at once and stand for one another.
    Rows that agree in a segment are first compared with the least key there, then with
    another, and then with each other where that left them in different components, so
    a large group of copies costs one comparison a member.  Texts that are null
    or have no words are linked with nothing.  Rows with one key are one node; a null key gets a null component.
    """
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    prints = written(rows.select("id", F.arrow_udf(_print, PRINT)("text").alias("p"))
                     .select("id", "p.n_shingles", F.struct("p.n_shingles", "p.set_a", "p.set_b").alias("same"), "p.segments", "p.sketch"),
                     "shingle-prints")
    whole = prints.where("id is not null and n_shingles > 0")
    chosen = written(whole.groupBy("same").agg(F.min("id").alias("least"), F.count("*").alias("uses"),
                                               F.any_value("segments").alias("segments"), F.any_value("sketch").alias("sketch")), "shingle-sets")
    copies = (join_counted(whole.select("id", "same"), chosen.select("same", "least", "uses"), "same", "uses")
              .where("id <> least").select(F.col("id").alias("a"), F.col("least").alias("b")))

    sets = chosen.select(F.col("least").alias("id"), F.col("same.n_shingles").alias("n"), "segments", "sketch")
    held = sets.select("id", F.explode("segments").alias("segment"))
    shared = (held.groupBy("segment").agg(F.min("id").alias("least"), F.max("id").alias("greatest"), F.count("*").alias("members"))
              .where("least < greatest").drop("greatest"))
    members = written(held.join(shared, "segment").distinct(), "shared-segments")
    first = _near(members.where("id <> least").select(F.col("least").alias("a"), F.col("id").alias("b")), sets)
    links = written(_verified(first, rows).unionAll(copies), "links")
    more = _near(_with_chosen_members(members, connected_components(links)), sets)
    links = written(links.unionAll(_verified(more, rows)), "links")

    # Members that these don't connect may still be similar to each other or to those that they do.
    open_members = written(_worth_comparing(members, connected_components(links), sets), "open-segments")
    second = _near_in_open_segments(open_members).distinct()
    groups = connected_components(links.unionAll(_verified(second, rows)))
    return (prints.join(groups, "id", "left")
            .select(F.col("id").alias(key), "n_shingles", F.coalesce("component", "id").alias("component")))


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each group of near-duplicates stays: the one with the smallest key.

    Rows that repeat the surviving key stay, and so do rows with a null key.
    """
    dropped = near_duplicate_groups(docs, key, text).where(F.col(key) > F.col("component")).select(key).distinct()
    return docs.join(dropped, key, "left_anti")
