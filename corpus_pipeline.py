"""Prepares a document table for training, stage by stage.

Each stage takes all that its predecessor kept, is written as Parquet in the
cluster's shared folder, and read again for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edpanel.llm import byte_pairs, decontaminate, near_duplicates, repeated_passages, toxicity
from edpanel.llm.jobs import TOXIC_FROM, vocabulary_path
from edpanel.llm.tables import free_name, written

#: Encoded pieces that a worker process keeps; the other stages need memory on the same workers.
CACHED_PIECES = 100_000


#: Texts that go to a worker process at a time; Spark's own limit would keep tens of thousands in an executor's memory.
TEXTS_PER_BATCH = 1_000
BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def limit_batches(spark: SparkSession) -> None:
    """Lower the session's limit on the rows of a batch, unless it is lower already."""
    if not 0 < int(spark.conf.get(BATCH_SETTING)) <= TEXTS_PER_BATCH:
        spark.conf.set(BATCH_SETTING, TEXTS_PER_BATCH)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that score as toxic; the model learns from all labelled ones.

    Documents without words stay, null texts included, and so do rows without a key.
    This stage comes first, so it limits the session's batches for all of them.
    """
    limit_batches(spark)
    score = free_name(docs, "toxicity")
    model = toxicity.learn_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return toxicity.score_toxicity(docs, model, output=score).where(F.col(score) < TOXIC_FROM).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: the one with the smallest key.

    Documents without words are no duplicates.  Rows with a key that stays, or with none, all stay.
    """
    return near_duplicates.drop_near_duplicates(docs).select(docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds, and leave out documents that consist of them.

    Other texts, null and empty ones included, stay as they are.
    """
    cut = free_name(docs, "cut")
    found = repeated_passages.remove_repeated_passages(docs, output=cut)
    n_removed, text = F.col(cut)["n_removed"], F.col(cut)["text"]
    return (found.where((n_removed == 0) | (n_removed < F.col(cut)["n_words"]))
            .withColumn("n_chars", F.when(n_removed > 0, F.length(text).cast("long")).otherwise(F.col("n_chars")))
            .withColumn("text", F.when(n_removed > 0, text).otherwise(F.col("text")))
            .select(docs.columns))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold passages of benchmark items; null and empty texts hold none."""
    return decontaminate.remove_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add token_ids, n_tokens and decodes_to_text: whether decoding the ids gives the text back.

    A null text has no tokens.  Where `docs` has a column of one of these names, the new one gets an underscore.
    """
    model = vocabulary_path()
    ids, count, same = (free_name(docs, name) for name in ("token_ids", "n_tokens", "decodes_to_text"))
    decoded = byte_pairs.decode_ids(ids, model, CACHED_PIECES)
    return (docs.withColumn(ids, byte_pairs.encode_text("text", model, CACHED_PIECES))
            .withColumn(count, F.size(ids).cast("long"))
            .withColumn(same, decoded == F.coalesce("text", F.lit(""))))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", remove_repeated_passages),
    ("benchmark passages", drop_contaminated),
    ("byte-pair encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
