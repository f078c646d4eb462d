"""Jobs over the text, page, chat and vector tables: each takes a session and the tables' folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edpanel.llm import (
    byte_pairs,
    chat_format,
    decontaminate,
    html_text,
    language_id,
    licences,
    near_duplicates,
    repeated_passages,
    repetitions,
    token_alignment,
    toxicity,
    url_lists,
    vector_search,
)

VOCABULARY = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _digest(text: Column) -> Column:
    return F.sha2(F.encode(text, "UTF-8"), 256)


def _in_fold(key: str, folds: int, fold: int) -> Column:
    """Whether a key belongs to the fold that learning leaves out."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % folds == fold, F.lit(False))


def vocabulary_path() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which near-duplicate group each document belongs to."""
    found = near_duplicates.near_duplicate_groups(_table(spark, folder, "documents"))
    return found.select("doc_id", "n_shingles", F.col("component").alias("component_id"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    return (html_text.extract_main_text(_table(spark, folder, "pages"), output="main_text")
            .select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars")))


def formatted_chats(turns: DataFrame) -> DataFrame:
    """Digests of conversations and of their learnt text, read back from the formatted chats."""
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (chat_format.format_chats(turns)
            .select("conv_id", chat_format.read_chat(F.col("formatted")).alias("turns"),
                    chat_format.learnt_text(F.col("segments")).alias("learnt"), "formatted", "valid_order")
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"), _digest(said).alias("turns_sha256"),
                    F.length("learnt").cast("long").alias("loss_chars"), _digest(F.col("learnt")).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars"), "valid_order"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document once passages of earlier documents are removed."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return (repeated_passages.remove_repeated_passages(docs, layout=False, output="d")
            .select("doc_id", "d.n_words", "d.n_removed", _digest(F.col("d.text")).alias("kept_sha256")))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands in benchmark items, and in which."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    items = F.array_sort(F.array_distinct(F.transform("c.matches", lambda m: m["item"])))
    return (decontaminate.find_benchmark_matches(docs, _table(spark, folder, "benchmark"), output="c")
            .select("doc_id", "c.n_words", "c.n_hit", items.alias("items"))
            .select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                    _digest(F.array_join("items", ",")).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated")))


#: Documents that score this much or more are predicted to be toxic.
TOXIC_FROM = 0.3


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity scores from models that never saw the held-out fold."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", _in_fold("doc_id", 4, 2).alias("held_out"))
    model = toxicity.learn_toxicity(docs.where("not held_out"), _table(spark, folder, "labels"))
    return (toxicity.score_toxicity(docs, model, output="score").select("doc_id", "held_out", "score")
            .withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int")))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return vector_search.nearest_vectors(_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    model = vocabulary_path()
    return (_table(spark, folder, "documents").select("doc_id", byte_pairs.encode_text("text", model).alias("ids"))
            .select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                    F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
                    _digest(byte_pairs.decode_ids("ids", model)).alias("decoded_sha256")))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, from a model that never saw the held-out fold."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang", _in_fold("doc_id", 3, 1).alias("held_out"))
    model = language_id.learn_languages(docs.where("not held_out"))
    return (docs.select("doc_id", "held_out", language_id.identify_language("text", model).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.accepted"))


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where documents name licenses, and all license labels that they carry."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    words = F.transform("l.places", lambda p: p["word"])
    return (licences.scan_licenses(docs, output="l")
            .select("doc_id", "l.n_words", F.size("l.places").cast("long").alias("n_base"),
                    F.array_min(words).alias("first_word"), F.array_max(words).alias("last_word"),
                    F.array_join(F.array_sort(F.array_distinct(F.transform("l.places", lambda p: p["label"]))), ",").alias("base_labels"),
                    F.array_join(licences.license_labels(F.col("l")), ",").alias("labels"),
                    F.when(F.size("l.places") > 0, 1.0).otherwise(F.coalesce(
                        F.array_max(F.transform("l.notices", lambda n: n["containment"])), F.lit(0.0))).alias("score")))


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary correspond in each document."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    aligned = token_alignment.align_tokens(docs, vocabulary_path(), os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))
    digested = aligned.withColumn("groups_sha256", F.when(F.col("n_groups") > 0, _digest(F.col("groups"))).otherwise("")).drop("groups")
    return token_alignment.weigh_links(digested).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


#: Sites and folders whose pages are blocked or allowed.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is blocked or allowed, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_lists.judge_urls(_table(spark, folder, "pages").select("page_id", "url"), rules)


def repetitive_texts(docs: DataFrame) -> DataFrame:
    """The periodic runs of each text (doc_id, text), the longest one, and digests of all runs and of the collapsed text."""
    longest = F.array_max(F.transform("r.runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    lines = F.transform("r.runs", lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n")))
    return (docs.select("doc_id", repetitions.find_repetitions("text").alias("r"))
            .select("doc_id", F.size("r.runs").cast("long").alias("n_runs"), longest.alias("longest"),
                    _digest(F.array_join(lines, "")).alias("runs_sha256"), _digest(F.col("r.collapsed")).alias("collapsed_sha256"))
            .select("doc_id", "n_runs", (-F.col("longest.col2")).alias("start"), F.col("longest.length").alias("length"),
                    (-F.col("longest.col3")).alias("period"),
                    F.expr("1000 * longest.length div -longest.col3").alias("exponent_milli"), "runs_sha256", "collapsed_sha256"))
