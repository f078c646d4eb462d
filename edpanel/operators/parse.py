"""Validation of release lines: every line is skipped, rejected or accepted.

Line 1 of a file is its header.  Blank lines (empty once one trailing
carriage return is removed) and lines whose first field is exactly ``TOTAL``
are skipped.  Any other line is accepted when it has 22 fields, a readable
period label and a non-empty organisation code, and is otherwise rejected
with the first failing reason.  All of it is row-local, so it runs in the
scan's stage with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edpanel.functions.csv_fields import has_wrong_field_count, split_line, strip_one_cr
from edpanel.functions.measures import to_count
from edpanel.functions.periods import normalise_period
from edpanel.schema import MEASURES

HEADER, BLANK, TOTAL, REJECTED, ACCEPTED = "header", "blank", "total", "rejected", "accepted"
REASON_FIELD_COUNT, REASON_BAD_PERIOD, REASON_BLANK_CODE = "field_count", "bad_period", "blank_code"

PARSED_COLUMNS = (["file_name", "line_no", "received_at", "Period", "OrgCode",
                   "ParentOrg", "OrgName"] + MEASURES)


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (file_name, line_no).

    Repeated deliveries of a line are exact copies, so a distinct over the
    four columns keeps one of each; it plans as a hash aggregate with a
    map-side step, where a keyed ``dropDuplicates`` would sort.
    """
    return lines.select("file_name", "line_no", "received_at", "raw_text").distinct()


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``text``, the split ``fields``, ``Period``, ``outcome`` and ``reason``."""
    # The split and the month each run inside a one-element explode: filters on
    # the outcome are then evaluated above them, and both are read once per line
    # instead of being copied into every expression that uses them.  The plan is
    # built in several projections, so building it stays cheap per batch.
    split = (lines.select("*", strip_one_cr("raw_text").alias("text"))
             .select("*", F.explode(F.array(split_line("text"))).alias("fields")))
    checked = split.select(
        "*", F.explode(F.array(normalise_period(F.col("fields.PeriodLabel")))).alias("_label_period"),
        has_wrong_field_count(F.col("fields")).alias("_wrong_count"))
    wrong, period = F.col("_wrong_count"), F.col("_label_period")
    blank_code = F.col("fields.OrgCode").isNull()
    outcome = (F.when(F.col("line_no") == 1, F.lit(HEADER))
               .when(F.col("text") == "", F.lit(BLANK))
               .when(F.col("fields.PeriodLabel").eqNullSafe("TOTAL"), F.lit(TOTAL))
               .when(wrong | period.isNull() | blank_code, F.lit(REJECTED))
               .otherwise(F.lit(ACCEPTED)))
    reason = (F.when(wrong, F.lit(REASON_FIELD_COUNT))
              .when(period.isNull(), F.lit(REASON_BAD_PERIOD))
              .otherwise(F.lit(REASON_BLANK_CODE)))
    return checked.select(
        *[c for c in split.columns],
        F.when(~wrong, period).alias("Period"),
        outcome.alias("outcome"),
        F.when(outcome == REJECTED, reason).alias("reason"))


def typed_fields(classified: DataFrame, *extra) -> DataFrame:
    """Project the parsed columns of classified lines (fields 2-4 exact, counts typed).

    The counts are typed in one pass over an array: written out per field, the
    generated method grows too large for the JVM to compile.  Most lines hold
    plain numbers only: one cast reads them all, and they are written as they were read.
    """
    texts = F.array(*[F.col(f"fields.{m}") for m in MEASURES])
    numbers = texts.try_cast("array<bigint>")
    counts = F.when(numbers.cast("array<string>").eqNullSafe(texts), numbers).otherwise(F.transform(texts, to_count))
    return classified.select("*", counts.alias("_counts")).select(
        "file_name", "line_no", "received_at", "Period",
        F.col("fields.OrgCode").alias("OrgCode"),
        F.col("fields.ParentOrg").alias("ParentOrg"),
        F.col("fields.OrgName").alias("OrgName"),
        *[F.col("_counts")[i].alias(m) for i, m in enumerate(MEASURES)],
        *extra,
    )


def accepted_lines(lines: DataFrame) -> DataFrame:
    """Typed organisation-month rows of the accepted lines.

    Repeated deliveries of a line stay repeated; callers that count lines use
    :func:`distinct_lines` first, while first-seen selection does not need to.
    """
    return typed_fields(classify_lines(lines).where(F.col("outcome") == ACCEPTED))


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Malformed lines with their reason: ``field_count``, ``bad_period`` or ``blank_code``."""
    return (classify_lines(lines).where(F.col("outcome") == REJECTED)
            .select("file_name", "line_no", "raw_text", "reason"))


def parse_releases(lines: DataFrame) -> DataFrame:
    """One typed row per accepted line, repeated deliveries counted once."""
    return accepted_lines(distinct_lines(lines))


def refresh_rejects(lines: DataFrame) -> DataFrame:
    """One row per rejected line, repeated deliveries counted once."""
    return rejected_lines(distinct_lines(lines))
