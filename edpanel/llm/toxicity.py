"""Toxicity scores from two class-conditional Kneser-Ney models.

Each class has continuation counts: in how many different left neighbours'
company a word stands, summed over the class's labelled documents.  The discount
comes from how many words have a count of one and of two, so it stays below one however
many documents there are.  Discounted counts back off to counts shared by both
classes, equally often in both: a word too rare to tell the classes apart then
favours neither.  A text's evidence is how far its words'
log-likelihood under the toxic model exceeds that under the ordinary one,
beyond a margin, per word of the text.

Counts are kept by 64-bit word hash in a table that grows with the documents, and
the distinct words of each text are joined to it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edpanel.llm.tables import free_name, written
from edpanel.llm.words import FOLD_TO_ALNUM, mix, word_hashes

#: A text's words are looked up in so many slots first; only those whose slot holds a word
#: with evidence are joined.  More words only make that sieve coarser.
SLOT_BITS = 22
#: Share of each class's likelihood that comes from the shared model.
BACKOFF = 0.4
#: A word counts as evidence as far as its log-likelihood ratio exceeds this share of the
#: greatest possible one, which is that of a word that only toxic texts use.
MARGIN = 0.7
#: Slope and offset of the calibration where labels are too few to tell, and the weight of that.
USUAL_CALIBRATION = (4.0, 1.0)
USUAL_WEIGHT = 0.1
#: One labelled document in so many is kept for calibration, or fewer if that makes more than about CALIBRATION_TEXTS.
CALIBRATION_FOLD = 8
CALIBRATION_TEXTS = 20_000
#: Texts whose words a worker process holds at a time.
TEXTS_AT_ONCE = 1_000


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _words(text: bytes | None) -> np.ndarray:
    return word_hashes((text or b"").translate(FOLD_TO_ALNUM))


def continuations(text: bytes | None) -> np.ndarray:
    """The hash of a word once for each different word before it (or the text's start)."""
    words = _words(text)
    before = np.concatenate([np.zeros(1, dtype=np.uint64), words[:-1]]) if len(words) else words
    _, first = np.unique(mix(before) + words, return_index=True)
    return words[first]


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Continuation counts of (toxic, text) rows, given out for so many texts at a time that they take little memory."""
    parts = (batch.slice(i, TEXTS_AT_ONCE) for batch in batches for i in range(0, batch.num_rows, TEXTS_AT_ONCE))
    for part in parts:
        toxic = part.column(0).to_numpy(zero_copy_only=False) > 0
        found = [continuations(t) for t in part.column(1).cast(pa.binary()).to_pylist()]
        words, places = np.unique(np.concatenate(found), return_inverse=True)
        of_toxic = np.bincount(places, np.repeat(toxic, [len(f) for f in found]), len(words)).astype(np.int64)
        ordinary = np.bincount(places, minlength=len(words)) - of_toxic
        yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(ordinary), pa.array(of_toxic)],
                                         ["word", "ordinary", "toxic"])


def count_continuations(labelled: DataFrame, text: str = "text", label: str = "toxic") -> DataFrame:
    """(word, ordinary, toxic): each word's continuation counts in both classes."""
    return (labelled.select(F.col(label).cast("int"), F.col(text)).mapInArrow(count_words, "word long, ordinary long, toxic long")
            .groupBy("word").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic")))


def count_totals(counts: DataFrame) -> np.ndarray:
    """What `word_evidence` needs to know of each class as a whole."""
    row = counts.agg(*(F.coalesce(F.sum(x.cast("long")), F.lit(0)) for c in (F.col("ordinary"), F.col("toxic"))
                       for x in (c, c > 0, c == 1, c == 2))).first()
    return np.array(row, dtype=float).reshape(2, 4)


def word_evidence(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """By word, from 0 to 1: how far the toxic model's log-likelihood exceeds the ordinary one's, beyond MARGIN.

    `counts` has a row for each class, and so has `totals`: the sum of the class's counts, and how
    many words have a count, a count of one and a count of two.
    """
    uses, words, once, twice = totals.T
    discounts = once / np.maximum(1, once + 2 * twice)
    left = uses - discounts * words
    if left.min() <= 0:
        return np.zeros(counts.shape[1])  # a class without any word that is used twice says nothing
    shared = BACKOFF * np.maximum(counts.sum(0), 1e-3) / uses.sum()
    likelihoods = (1 - BACKOFF) * np.maximum(counts - discounts[:, None], 0) / left[:, None] + shared
    greatest = np.log1p((1 - BACKOFF) / BACKOFF * uses.sum() / left[1])
    ratio = (np.log(likelihoods[1]) - np.log(likelihoods[0])) / greatest
    return np.clip((ratio - MARGIN) / (1 - MARGIN), 0, 1)


@dataclass(frozen=True)
class ToxicityModel:
    words: DataFrame  # (word, evidence) of the words that have evidence
    slots: np.ndarray  # whether any of them falls into a slot, as packed bits
    slope: float
    offset: float


def _scale(evidence):
    return np.log(np.asarray(evidence) + 1e-3) - np.log(1e-2)


def calibrate(evidence: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve that fits best on a grid, leaning to USUAL_CALIBRATION."""
    x = _scale(evidence)

    def loss(slope: float, offset: float) -> float:
        logits = slope * x + offset
        away = (slope - USUAL_CALIBRATION[0]) ** 2 + (offset - USUAL_CALIBRATION[1]) ** 2
        return float((np.logaddexp(0, logits) - toxic * logits).sum() + USUAL_WEIGHT * away)

    return min(((slope, offset) for slope in np.arange(1, 8.1, 0.5).tolist() for offset in np.arange(-5, 7.1, 0.5).tolist()),
               key=lambda found: loss(*found))


def calibration_fold(labelled: int) -> int:
    """One in how many of so many labelled documents calibrates; all others are counted."""
    return max(CALIBRATION_FOLD, -(-labelled // CALIBRATION_TEXTS))


def learn_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                   label: str = "toxic") -> ToxicityModel:
    """Count over the labelled documents, and calibrate on a bounded sample of them kept out of the counts.

    Rows of `labels` without a label are ignored; a key with several labels is
    toxic if one of them says so.  Without toxic labelled texts every text scores low.
    """
    # Labels grow with the documents, so they are never broadcast, however few there are.
    truth = labels.where(F.col(label).isNotNull()).groupBy(F.col(key).alias("key")).agg(F.max(label).alias("toxic")).hint("merge")
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).where("key is not null and text is not null")
    kept_back = F.pmod(F.xxhash64("key"), F.lit(calibration_fold(truth.count()))) == 0
    counts = written(count_continuations(texts.where(~kept_back).join(truth, "key")), "toxicity-counts")
    totals = count_totals(counts)
    evidence = F.arrow_udf(lambda ordinary, toxic: pa.array(word_evidence(np.array([ordinary.to_numpy(), toxic.to_numpy()]), totals)),
                           "double")("ordinary", "toxic")
    words = written(counts.where("toxic > 0").select("word", evidence.alias("evidence")).where("evidence > 0"), "toxicity-words")
    taken = np.zeros(1 << SLOT_BITS, dtype=bool)
    slot = F.shiftrightunsigned("word", 64 - SLOT_BITS).cast("int")
    taken[words.select(slot.alias("slot")).distinct().toArrow().column(0).to_numpy()] = True
    model = ToxicityModel(words, np.packbits(taken), *USUAL_CALIBRATION)
    measured = (add_evidence(texts.where(kept_back).join(truth.where(kept_back).hint("merge"), "key"), model, "text", "evidence")
                .select("evidence", "toxic").toArrow())
    slope, offset = calibrate(measured["evidence"].to_numpy(), measured["toxic"].to_numpy())
    return replace(model, slope=slope, offset=offset)


def add_evidence(docs: DataFrame, model: ToxicityModel, text: str, output: str) -> DataFrame:
    """Add a column with the mean evidence of a text's words; it is 0 for texts without words."""
    slots = model.slots

    def look_up(texts: pa.Array) -> pa.Array:
        sizes, found, shares = [0], [], []
        for data in texts.cast(pa.binary()):
            words = _words(data.as_py())
            at = _slots(words)
            near, uses = np.unique(words[(slots[at >> 3] >> (7 - (at & 7)) & 1).astype(bool)], return_counts=True)
            found.append(near.view(np.int64))
            shares.append(uses / max(1, len(words)))
            sizes.append(sizes[-1] + len(near))
        pairs = pa.StructArray.from_arrays([pa.array(np.concatenate([np.zeros(0, np.int64), *found])),
                                            pa.array(np.concatenate([np.zeros(0), *shares]))], ["word", "share"])
        return pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pairs)

    # Equal texts have equal evidence, so they are told apart by two hashes and looked up once.
    same_text = F.struct(F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b"))
    near = F.explode(F.arrow_udf(look_up, "array<struct<word:bigint,share:double>>")(F.col(text)))
    # Words and texts grow alike, so neither side is broadcast at any size.
    found_text, found_sum = free_name(docs, f"{output}_text"), free_name(docs, f"{output}_sum")
    found = (docs.select(same_text.alias("same"), near.alias("near")).select("same", "near.word", "near.share").distinct()
             .join(model.words.hint("merge"), "word").groupBy(F.col("same").alias(found_text))
             .agg(F.sum(F.col("share") * F.col("evidence")).alias(found_sum)))
    return (docs.withColumn(output, same_text).join(found.hint("merge"), F.col(output) == F.col(found_text), "left")
            .withColumn(output, F.coalesce(found_sum, F.lit(0.0))).drop(found_text, found_sum))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", output: str = "toxicity") -> DataFrame:
    """Add a column with the chance (0 to 1) that a text is toxic.

    Texts without words, null included, score lowest.  Rows, repeated ones included, are kept,
    and so are other columns, except that a column named `output` is replaced.
    """
    scaled = F.log(F.col(output) + 1e-3) - float(np.log(1e-2))
    return add_evidence(docs, model, text, output).withColumn(output, 1 / (1 + F.exp(-(model.slope * scaled + model.offset))))
