"""A refresh that loads only release files that are new or changed, and keeps a ledger of them.

The ledger is a stored table with one row for each content that was loaded
from a release file: the file, the SHA-256 of its lines, the run, and how many organisations and
facts it added.  A file whose content the ledger has is neither parsed nor staged again.

A run first writes down what it will add, then adds it, and enters the
ledger last.  A run that stops in between is finished by the next one, from
what it wrote down, so no row is added twice and every count stays right.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edpanel.operators.first_seen import first_seen
from edpanel.plans.refresh import new_rejects, stage_lines
from edpanel.schema import ENTITY, FACT_COLUMNS, MEASURES, ORGANISATION_COLUMNS, PERIOD
from edpanel.session import new_work_dir
from edpanel.sources.code_list import export_code_list
from edpanel.sources.store import PanelStore

LEDGER = "file_name string, content_hash string, run int, new_organisations bigint, new_facts bigint"
RUN = "run int, folder string"


class LedgerStore(PanelStore):
    """A store that also has the ledger of loaded files and the list of runs."""

    @property
    def ledger_path(self) -> str:
        return f"{self.root}/file_ledger"

    @property
    def run_path(self) -> str:
        return f"{self.root}/runs"

    def create(self, spark: SparkSession) -> "LedgerStore":
        super().create(spark)
        spark.createDataFrame([], LEDGER).write.mode("ignore").parquet(self.ledger_path)
        spark.createDataFrame([], RUN).write.mode("ignore").parquet(self.run_path)
        return self

    def ledger(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(LEDGER).parquet(self.ledger_path)

    def runs(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(RUN).parquet(self.run_path)


def content_hashes(lines: DataFrame) -> DataFrame:
    """(file_name, content_hash): the SHA-256 of each file's lines in order, each followed by a line feed.

    Rows that repeat a line's position count once.  A file is hashed line by line as its sorted
    lines stream through one task, so its size doesn't matter for memory.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, state = (None, None), None
        for batch in batches:
            done = []
            for name, line_no, text in zip(*(column.to_pylist() for column in batch.columns)):
                if (name, line_no) == last:
                    continue
                if name != last[0]:
                    if state is not None:
                        done.append((last[0], state.hexdigest()))
                    state = hashlib.sha256()
                last = name, line_no
                state.update(text.encode())
                state.update(b"\n")
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*done)], ["file_name", "content_hash"])
        if state is not None:
            yield pa.RecordBatch.from_arrays([pa.array([last[0]]), pa.array([state.hexdigest()])], ["file_name", "content_hash"])

    return (lines.select("file_name", "line_no", "raw_text").repartition("file_name")
            .sortWithinPartitions("file_name", "line_no")
            .mapInArrow(digest, "file_name string, content_hash string"))


def _write_down(lines: DataFrame, changed: DataFrame, store: LedgerStore, folder: str) -> None:
    """Write what the changed files add to `folder`: rows with the file that each comes from."""
    spark = lines.sparkSession
    staged = stage_lines(lines.join(changed, "file_name", "left_semi"), f"{folder}/staged")
    store.append_rejects(new_rejects(staged, store.rejects(spark)))
    accepted = staged.where(F.col("reason").isNull())
    months = [r[0] for r in accepted.select(PERIOD).distinct().collect()]
    key = [PERIOD, ENTITY]
    (first_seen(accepted, [ENTITY], ["ParentOrg", "OrgName"], keep_order=True)
     .join(store.organisations(spark).select(ENTITY), ENTITY, "left_anti").write.parquet(f"{folder}/organisations"))
    (first_seen(accepted, key, MEASURES, keep_order=True)
     .join(store.facts(spark).where(F.col(PERIOD).isin(months)).select(*key), key, "left_anti").write.parquet(f"{folder}/facts"))


def _finish(spark: SparkSession, store: LedgerStore, run: int, folder: str) -> None:
    """Add what a run wrote down and the store lacks, organisations first, then enter its files in the ledger."""
    organisations, facts = spark.read.parquet(f"{folder}/organisations"), spark.read.parquet(f"{folder}/facts")
    key = [PERIOD, ENTITY]
    store.append_organisations(organisations.select(*ORGANISATION_COLUMNS)
                               .join(store.organisations(spark).select(ENTITY), ENTITY, "left_anti"))
    store.append_facts(facts.select(*FACT_COLUMNS).join(store.facts(spark).select(*key), key, "left_anti"))

    def added(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("file_name").agg(F.count("*").alias(name))

    (spark.read.parquet(f"{folder}/files")
     .join(added(organisations, "new_organisations"), "file_name", "left").join(added(facts, "new_facts"), "file_name", "left")
     .select("file_name", "content_hash", F.lit(run).alias("run"), *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                                                     for c in ("new_organisations", "new_facts")))
     .write.mode("append").parquet(store.ledger_path))


def refresh_changed_files(lines: DataFrame, store: LedgerStore) -> int:
    """Merge release files into the store unless the ledger has their content; returns how many were loaded.

    The tables end as after a refresh with all lines, as long as files that arrive later
    are loaded later.  Only one run may write to a store at a time.
    """
    spark = lines.sparkSession
    store.create(spark)
    # The list of runs and the ledger's runs are as short as the history of refreshes.
    entered = {r.run for r in store.ledger(spark).select("run").distinct().collect()}
    runs = {r.run: r.folder for r in store.runs(spark).collect()}
    for run in sorted(runs.keys() - entered):
        _finish(spark, store, run, runs[run])

    folder = new_work_dir(spark, "changed-files")
    content_hashes(lines).join(store.ledger(spark), ["file_name", "content_hash"], "left_anti").write.parquet(f"{folder}/files")
    changed = spark.read.parquet(f"{folder}/files")
    loaded = changed.count()
    if loaded:
        _write_down(lines, changed, store, folder)
        run = max(runs, default=0) + 1
        spark.createDataFrame([(run, folder)], RUN).write.mode("append").parquet(store.run_path)
        _finish(spark, store, run, folder)
        export_code_list(store.organisations(spark), store.code_list_path)
    return loaded


def files_in_ledger(ledger: DataFrame) -> DataFrame:
    """One row per release file: the content loaded last, its run, and all rows that the file has added."""
    latest = F.max_by(F.struct("content_hash", "run"), "run").alias("latest")
    return (ledger.groupBy("file_name").agg(latest, F.sum("new_organisations").alias("new_organisations"), F.sum("new_facts").alias("new_facts"))
            .select("file_name", "latest.*", "new_organisations", "new_facts"))
