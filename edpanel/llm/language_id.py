"""Language identification from averaged hashed subword embeddings and a linear softmax.

A text is the mean of the embeddings of its hashed 3- and 4-byte grams.  The
embeddings and the softmax layer are trained together by stochastic gradient
descent on a bounded sample of labelled texts.  A temperature and a rejection
threshold are then fitted on sampled texts that training left out.  For scoring, both
layers collapse into one table of class scores per bucket.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 13
#: Labelled texts that the model is fitted on, at most.
SAMPLE_TEXTS = 3000
#: Bytes of a text whose grams are hashed at a time.
STEP_BYTES = 1 << 20

_LETTER = regex.compile(r"\p{L}")
_MULTIPLIERS = (np.uint32(0x9E3779B1), np.uint32(0x85EBCA77), np.uint32(0xC2B2AE3D), np.uint32(0x27D4EB2F))
UNDETERMINED = "und"


def gram_counts(data: bytes) -> np.ndarray:
    """How often the text's 3- and 4-byte grams fall into each bucket; A-Z count as a-z."""
    counts = np.zeros(BUCKETS)
    for start in range(0, len(data), STEP_BYTES):
        codes = np.frombuffer(data[start:start + STEP_BYTES + 3].lower(), dtype=np.uint8).astype(np.uint32)
        if len(codes) < 3:
            break
        three = codes[:-2] * _MULTIPLIERS[0] + codes[1:-1] * _MULTIPLIERS[1] + codes[2:] * _MULTIPLIERS[2]
        four = three[:-1] + codes[3:] * _MULTIPLIERS[3]
        for grams in (three[:STEP_BYTES], four[:STEP_BYTES]):
            grams = (grams ^ (grams >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
            counts += np.bincount(grams >> np.uint32(19), minlength=BUCKETS)
    return counts


@dataclass(frozen=True)
class LanguageModel:
    labels: tuple[str, ...]
    scores: np.ndarray  # bucket x label, already divided by the temperature
    bias: np.ndarray
    least_score: float  # texts that score lower are rejected

    def predict(self, data: bytes) -> tuple[str, float]:
        counts = gram_counts(data)
        logits = counts @ self.scores / max(1.0, counts.sum()) + self.bias
        chances = np.exp(logits - logits.max())
        best = int(chances.argmax())
        return self.labels[best], float(chances[best] / chances.sum())


def used_buckets(data: bytes) -> bytes:
    """The buckets that a text uses and how often, as two rows of int32."""
    counts = gram_counts(data)
    used = np.flatnonzero(counts)
    return np.stack([used, counts[used]]).astype(np.int32).tobytes()


def fit(texts: list[bytes], labels: list[str], width: int = 16, epochs: int = 30, rate: float = 4.0,
        rejected: float = 0.01, seed: int = 7) -> LanguageModel:
    """Train on texts given by `used_buckets`; a fifth of them calibrates temperature and rejection."""
    names = tuple(sorted(set(labels)))
    if not names:
        return LanguageModel((UNDETERMINED,), np.zeros((BUCKETS, 1)), np.zeros(1), 0.0)

    def shares(chosen: np.ndarray) -> np.ndarray:
        """Each chosen text's share of grams by bucket."""
        found = np.zeros((len(chosen), BUCKETS), np.float32)
        for row, text in zip(found, chosen.tolist()):
            used, counts = np.frombuffer(texts[text], np.int32).reshape(2, -1)
            row[used] = counts / max(1, counts.sum())
        return found

    truth = np.array([names.index(label) for label in labels])
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(truth))
    kept_back, train = np.split(order, [len(order) // 5])
    scale = np.sqrt(BUCKETS) / 8
    embed = rng.normal(0, 0.1, (BUCKETS, width)).astype(np.float32)
    layer, bias = np.zeros((width, len(names)), np.float32), np.zeros(len(names), np.float32)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for batch in np.array_split(rng.permutation(train), max(1, len(train) // 32)):
            x = shares(batch) * scale
            hidden = x @ embed
            logits = hidden @ layer + bias
            error = np.exp(logits - logits.max(1, keepdims=True))
            error /= error.sum(1, keepdims=True)
            error[np.arange(len(batch)), truth[batch]] -= 1
            error /= len(batch)
            back = error @ layer.T
            layer -= step * (hidden.T @ error)
            bias -= step * error.sum(0)
            embed -= step * (x.T @ back)
    table = scale * (embed @ layer).astype(np.float64)
    held = kept_back if len(kept_back) else train
    logits = np.concatenate([shares(part) @ table for part in np.array_split(held, len(held) // 32 + 1)]) + bias

    def chances(temperature: float) -> np.ndarray:
        e = np.exp((logits - logits.max(1, keepdims=True)) / temperature)
        return e / e.sum(1, keepdims=True)

    right = np.arange(len(held)), truth[held]
    temperature = min(np.geomspace(0.25, 8, 26), key=lambda t: -np.log(chances(t)[right] + 1e-12).mean())
    least = float(np.quantile(chances(temperature).max(1), rejected))
    return LanguageModel(names, table / temperature, bias.astype(np.float64) / temperature, least)


def learn_languages(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
                    limit: int = SAMPLE_TEXTS) -> LanguageModel:
    """Fit a model on at most `limit` rows with a language and a letter, chosen by a hash of the key.

    The driver gets the buckets that each text uses, at most BUCKETS of them.
    """
    rows = labelled.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    rows = rows.where("lang is not null and text is not null")
    chosen = rows.select(F.xxhash64(F.col("key")).alias("order")).orderBy("order").limit(limit)
    last = chosen.agg(F.max("order")).first()[0]

    def count(texts: pa.Array) -> pa.Array:
        return pa.array([used_buckets(t) for t in texts.cast(pa.binary()).to_pylist()], pa.binary())

    sample = (rows.where(F.xxhash64("key") <= F.lit(last)).where(F.col("text").rlike(r"\p{L}"))
              .limit(limit).select("lang", F.arrow_udf(count, "binary")("text").alias("counts")).toArrow())
    # The order in which rows arrive must not change the model.
    found = sorted(zip(sample["lang"].to_pylist(), sample["counts"].to_pylist()))
    return fit([counts for _, counts in found], [lang for lang, _ in found])


def identify_language(text: Column | str, model: LanguageModel) -> Column:
    """(lang, score, accepted) of each whole text.

    `score` is the calibrated chance of `lang`, and `accepted` is false where it
    is lower than for nearly all texts of known languages.  A null text, or one without a
    letter, gives ``und`` with score 0, not accepted.
    """
    def identify(texts: pa.Array) -> pa.Array:
        found = []
        for data in texts.to_pylist():
            if data is None or not _LETTER.search(data):
                found.append((UNDETERMINED, 0.0))
            else:
                found.append(model.predict(data.encode()))
        scores = [score for _, score in found]
        return pa.StructArray.from_arrays(
            [pa.array([name for name, _ in found], pa.string()), pa.array(scores, pa.float64()),
             pa.array([name != UNDETERMINED and score >= model.least_score for name, score in found], pa.bool_())],
            ["lang", "score", "accepted"])

    return F.arrow_udf(identify, "struct<lang:string,score:double,accepted:boolean>")(F.col(text) if isinstance(text, str) else text)
