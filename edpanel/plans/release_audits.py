"""Audits of the raw release lines: parsing outcomes, copies, revisions,
late arrivals, renames and how the lines compare with the stored tables.

Everything starts from :func:`edpanel.operators.parse.classify_lines`, which
is row-local.  Counts of lines first drop repeated deliveries of the same
(file_name, line_no); first-seen selections do not need to, since copies
are identical and ``min_by`` picks either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edpanel.functions.measures import is_whole_number_text, strip_whole_suffix, to_count
from edpanel.functions.periods import file_month, month_index, normalise_period
from edpanel.operators.first_seen import first_seen
from edpanel.operators.parse import (
    ACCEPTED,
    BLANK,
    REJECTED,
    TOTAL,
    accepted_lines,
    classify_lines,
    distinct_lines,
    parse_releases,
    refresh_rejects,
)
from edpanel.schema import ARRIVAL_ORDER, ENTITY, MEASURES, PERIOD
from edpanel.session import new_work_dir

__all__ = ["parse_releases", "refresh_rejects"]

_KEY = [PERIOD, ENTITY]


def _unpivot_measures(df: DataFrame, keys: list[str], fields: dict[str, str]) -> DataFrame:
    """Turn per-measure columns ``{prefix}{measure}`` into one row per measure.

    ``fields`` maps output names to column prefixes.
    """
    entries = [F.struct(F.lit(m).alias("measure"),
                        *[F.col(f"{prefix}{m}").alias(name) for name, prefix in fields.items()])
               for m in MEASURES]
    return (df.select(*keys, F.explode(F.array(*entries)).alias("_m"))
              .select(*keys, "_m.*"))


def normalise_periods(lines: DataFrame) -> DataFrame:
    """Every distinct period label of the data lines and its month, or null."""
    c = classify_lines(lines).where(F.col("outcome").isin(ACCEPTED, REJECTED))
    labels = (c.select(F.col("fields.PeriodLabel").alias("label"))
              .where(F.col("label").isNotNull()).distinct())
    return labels.withColumn("period", normalise_period("label"))


def measure_parse_audit(lines: DataFrame) -> DataFrame:
    """Blank and unreadable measure values per release file and measure.

    The counts are aggregated per file first (one partial aggregate), and
    only the small per-file result is turned into one row per measure.
    """
    acc = classify_lines(distinct_lines(lines)).where(F.col("outcome") == ACCEPTED)
    aggs = []
    for m in MEASURES:
        raw = F.col(f"fields.{m}")
        aggs.append(F.sum(raw.isNull().cast("bigint")).alias(f"b_{m}"))
        aggs.append(F.sum((raw.isNotNull() & ~is_whole_number_text(strip_whole_suffix(raw))).cast("bigint")).alias(f"u_{m}"))
    per_file = acc.groupBy("file_name").agg(*aggs)
    long = _unpivot_measures(per_file, ["file_name"], {"blank": "b_", "unreadable": "u_"})
    return long.where((F.col("blank") > 0) | (F.col("unreadable") > 0))


def release_file_profile(lines: DataFrame) -> DataFrame:
    """One validation summary per release file."""
    c = classify_lines(distinct_lines(lines))
    outcome = F.col("outcome")

    def count_of(value: str) -> F.Column:
        return F.sum((outcome == value).cast("bigint"))

    accepted_period = F.when(outcome == ACCEPTED, F.col(PERIOD))
    return (c.groupBy("file_name")
            .agg(F.min("received_at").alias("received_at"),
                 F.count(F.lit(1)).alias("lines"),
                 count_of(BLANK).alias("blank"),
                 count_of(TOTAL).alias("totals"),
                 count_of(ACCEPTED).alias("accepted"),
                 count_of(REJECTED).alias("rejected"),
                 F.bool_and(F.col("raw_text").endswith("\r")).alias("crlf"),
                 F.min(accepted_period).alias("min_period"),
                 F.max(accepted_period).alias("max_period")))


def release_total_reconciliation(lines: DataFrame) -> DataFrame:
    """Each file's TOTAL line against the sum of its accepted lines, per measure."""
    c = classify_lines(distinct_lines(lines)).where(F.col("outcome").isin(TOTAL, ACCEPTED))
    is_total = F.col("outcome") == TOTAL
    values = F.struct(*[to_count(F.col(f"fields.{m}")).alias(m) for m in MEASURES])
    first_total = F.min_by(F.when(is_total, values), F.when(is_total, F.col("line_no")))
    sums = [F.coalesce(F.sum(F.when(~is_total, F.coalesce(to_count(F.col(f"fields.{m}")),
                                                         F.lit(0).cast("bigint")))),
                       F.lit(0).cast("bigint")).alias(f"s_{m}") for m in MEASURES]
    per_file = (c.groupBy("file_name").agg(first_total.alias("_t"), *sums)
                .select("file_name", *[F.col(f"_t.{m}").alias(f"t_{m}") for m in MEASURES],
                        *[f"s_{m}" for m in MEASURES]))
    long = _unpivot_measures(per_file, ["file_name"], {"total_line": "t_", "line_sum": "s_"})
    return long.withColumn("difference", F.col("total_line") - F.col("line_sum"))


def late_rows(lines: DataFrame) -> DataFrame:
    """Accepted rows whose month is earlier than their file's publication month."""
    acc = parse_releases(lines).withColumn("file_month", file_month("file_name"))
    return (acc.where(F.col("file_month").isNotNull() & (F.col(PERIOD) < F.col("file_month")))
            .select("file_name", "line_no", ENTITY, PERIOD, "file_month",
                    (month_index(F.col("file_month")) - month_index(F.col(PERIOD)))
                    .cast("int").alias("months_late")))


def late_files(lines: DataFrame) -> DataFrame:
    """Files received after a file for a later month.

    Each arrival counts towards every earlier month of the calendar.  Summed per
    month and arrival time, a running total then tells each file how many
    later-month files came before it, without comparing files.
    """
    files = (lines.groupBy("file_name").agg(F.min("received_at").alias("received_at"))
             .withColumn("file_month", file_month("file_name"))
             .where(F.col("file_month").isNotNull())
             .withColumn("m", month_index(F.col("file_month"))))
    first_month = files.agg(F.min("m").alias("first_m")).scalar()
    later = (files.withColumn("first_m", first_month).where(F.col("m") > F.col("first_m"))
             .select(F.explode(F.sequence(F.col("first_m"), F.col("m") - 1)).alias("m"), "received_at")
             .groupBy("m", "received_at").agg(F.count(F.lit(1)).alias("arrived")))
    events = files.select("m", "received_at", "file_name", "file_month").unionByName(later, allowMissingColumns=True)
    earlier = (Window.partitionBy("m").orderBy(F.unix_micros("received_at"))
               .rangeBetween(Window.unboundedPreceding, -1))
    return (events.withColumn("overtaken_by", F.sum("arrived").over(earlier))
            .where(F.col("file_name").isNotNull() & (F.col("overtaken_by") > 0))
            .select("file_name", "file_month", "received_at", "overtaken_by"))


def duplicate_release_lines(lines: DataFrame) -> DataFrame:
    """Text lines repeated at different positions of the same file."""
    text = F.col("raw_text")
    blank = (text == "") | (text == "\r")
    return (lines.where(~blank)
            .groupBy("file_name", "raw_text")
            .agg(F.count_distinct("line_no").alias("copies"),
                 F.min("line_no").alias("first_line"))
            .where(F.col("copies") >= 2))


def new_organisation_codes(lines: DataFrame, orgs: DataFrame) -> DataFrame:
    """Codes on accepted lines that the organisation table lacks, with their first line."""
    unknown = parse_releases(lines).select(ENTITY, *ARRIVAL_ORDER).join(orgs.select(ENTITY), ENTITY, "left_anti")
    return (unknown.groupBy(ENTITY)
            .agg(F.min(F.struct(*ARRIVAL_ORDER)).alias("_first"), F.count(F.lit(1)).alias("lines"))
            .select(ENTITY, F.col("_first.file_name").alias("first_file"),
                    F.col("_first.line_no").alias("first_line"),
                    F.col("_first.received_at").alias("first_received_at"), "lines"))


def pending_fact_keys(lines: DataFrame, facts: DataFrame) -> DataFrame:
    """Per month, accepted keys not yet in the fact table and the lines carrying them."""
    acc = accepted_lines(lines).select(*_KEY, "file_name", "line_no")
    pending = acc.join(facts.select(*_KEY), _KEY, "left_anti")
    return (pending.distinct().groupBy(PERIOD)
            .agg(F.count_distinct(ENTITY).alias("new_keys"),
                 F.count(F.lit(1)).alias("lines")))


def _differences(left: str, right: str) -> list[F.Column]:
    return [(~F.col(f"{left}{m}").eqNullSafe(F.col(f"{right}{m}"))) for m in MEASURES]


def _written_lines(lines: DataFrame) -> DataFrame:
    """The parsed lines, written to the shared work folder so that later steps don't parse them again."""
    spark = lines.sparkSession
    path = new_work_dir(spark, "parsed-lines")
    parse_releases(lines).write.parquet(path)
    return spark.read.parquet(path)


def ignored_revisions(lines: DataFrame) -> DataFrame:
    """Later accepted lines of a key whose figures differ from its first-seen line."""
    acc = _written_lines(lines)
    first = first_seen(acc, _KEY, MEASURES + ["file_name", "line_no"])
    first = first.select(*_KEY, F.col("file_name").alias("first_file"),
                         F.col("line_no").alias("first_line"),
                         *[F.col(m).alias(f"f_{m}") for m in MEASURES])
    joined = acc.join(first, _KEY)
    changed = sum((d.cast("int") for d in _differences("", "f_")), F.lit(0))
    return (joined.where(~((F.col("file_name") == F.col("first_file"))
                           & (F.col("line_no") == F.col("first_line"))))
            .withColumn("changed", changed.cast("int"))
            .where(F.col("changed") > 0)
            .select(*_KEY, "file_name", "line_no", "first_file", "first_line", "changed"))


def organisation_renames(lines: DataFrame) -> DataFrame:
    """Codes whose (ParentOrg, OrgName) varies across accepted lines, one row per version."""
    acc = parse_releases(lines)
    order = F.struct(*[F.col(c) for c in ARRIVAL_ORDER])
    pairs = (acc.groupBy(ENTITY, "ParentOrg", "OrgName")
             .agg(F.min(order).alias("_first"), F.count(F.lit(1)).alias("lines")))
    w = Window.partitionBy(ENTITY)
    versions = (pairs.withColumn("_versions", F.count(F.lit(1)).over(w))
                .withColumn("_earliest", F.min("_first").over(w))
                .where(F.col("_versions") > 1))
    return versions.select(ENTITY, "ParentOrg", "OrgName",
                           F.col("_first.file_name").alias("first_file"),
                           F.col("_first.line_no").alias("first_line"),
                           "lines", (F.col("_first") == F.col("_earliest")).alias("kept"))


def stored_vs_release_mismatches(facts: DataFrame, lines: DataFrame) -> DataFrame:
    """Stored facts whose figures differ from the key's first-seen release line."""
    first = first_seen(_written_lines(lines), _KEY, MEASURES + ["file_name", "line_no"])
    first = first.select(*_KEY, "file_name", "line_no",
                         *[F.col(m).alias(f"l_{m}") for m in MEASURES])
    stored = facts.select(*_KEY, *[F.col(m).alias(f"s_{m}") for m in MEASURES])
    joined = stored.join(first, _KEY)
    diffs = _differences("s_", "l_")
    changed = sum((d.cast("int") for d in diffs), F.lit(0))
    names = F.filter(F.array(*[F.when(d, F.lit(m)) for d, m in zip(diffs, MEASURES)]),
                     lambda x: x.isNotNull())
    return (joined.withColumn("changed", changed.cast("int"))
            .where(F.col("changed") > 0)
            .select(*_KEY, "file_name", "line_no", "changed", names.alias("measures")))


def fact_revision_history(lines: DataFrame) -> DataFrame:
    """Every published version of each key's figures and the time it was in force.

    The last line that arrives at one time gives the figures published then.  They are picked
    with a partial aggregate, so the windows see one row per key and arrival time.
    """
    figures = F.struct(*MEASURES)
    published = (accepted_lines(lines).groupBy(*_KEY, "received_at")
                 .agg(F.max_by(figures, F.struct("file_name", "line_no")).alias("figures")))
    in_time = Window.partitionBy(*_KEY).orderBy("received_at")
    return (published.withColumn("_before", F.lag("figures").over(in_time))
            .where(~F.col("figures").eqNullSafe(F.col("_before")))
            .select(*_KEY, F.row_number().over(in_time).alias("version"), F.col("received_at").alias("valid_from"),
                    F.lead("received_at").over(in_time).alias("valid_to"), "figures.*"))


def approx_distinct_orgs_by_period(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct organisations per month of the accepted lines.

    HyperLogLog++ sketches are built per task and merged, so neither copies
    nor a month holding most of the rows need a shuffle of the lines.
    """
    acc = accepted_lines(lines)
    return acc.groupBy(PERIOD).agg(F.approx_count_distinct(ENTITY, rsd).alias("organisations"))


# Reference SQL for DuckDB over tables named like the sources.  Lines are
# split by a regular expression over quoted and unquoted fields, independent
# of Spark's CSV reader, so the tests compare two separate parsers.

_MONTHS_LIST = "[" + ", ".join(
    f"'{m}'" for m in ["JANUARY", "FEBRUARY", "MARCH", "APRIL", "MAY", "JUNE", "JULY",
                       "AUGUST", "SEPTEMBER", "OCTOBER", "NOVEMBER", "DECEMBER"]) + "]"

_TO_COUNT = ("CASE WHEN regexp_full_match({t}, '-?[0-9]+') THEN TRY_CAST({t} AS BIGINT) END")


def _count_sql(field: str) -> str:
    trimmed = f"trim({field})"
    stripped = (f"(CASE WHEN suffix({trimmed}, '.0') THEN left({trimmed}, length({trimmed}) - 2)"
                f" ELSE {trimmed} END)")
    return _TO_COUNT.format(t=stripped)


CLASSIFIED_LINES_SQL = f"""
WITH raw AS (SELECT DISTINCT file_name, line_no, received_at, raw_text FROM release_lines),
l AS (
  SELECT *, CASE WHEN suffix(raw_text, chr(13)) THEN left(raw_text, length(raw_text) - 1)
                 ELSE raw_text END AS text
  FROM raw),
s AS (
  SELECT *, list_transform(
      regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
      lambda f: CASE WHEN f = '' THEN NULL
                WHEN length(f) >= 2 AND left(f, 1) = '"' AND right(f, 1) = '"'
                  THEN nullif(replace(substr(f, 2, length(f) - 2), '""', '"'), '')
                ELSE f END) AS fields
  FROM l),
p AS (
  SELECT *, fields[1] AS label, len(fields) AS nfields,
         list_position({_MONTHS_LIST}, upper(string_split(fields[1], '-')[2])) AS month_no,
         string_split(fields[1], '-')[3] AS year_text
  FROM s),
c AS (
  SELECT *,
    CASE WHEN coalesce(month_no, 0) > 0 AND coalesce(regexp_full_match(year_text, '[0-9]{{4}}'), false)
         THEN year_text || '-' || lpad(CAST(month_no AS VARCHAR), 2, '0') END AS label_period
  FROM p),
classified AS (
  SELECT *,
    CASE WHEN nfields <> 22 THEN 'field_count'
         WHEN label_period IS NULL THEN 'bad_period'
         WHEN fields[2] IS NULL THEN 'blank_code' END AS why,
    CASE WHEN line_no = 1 THEN 'header'
         WHEN text = '' THEN 'blank'
         WHEN label IS NOT DISTINCT FROM 'TOTAL' THEN 'total'
         WHEN nfields <> 22 OR label_period IS NULL OR fields[2] IS NULL THEN 'rejected'
         ELSE 'accepted' END AS outcome
  FROM c),
accepted AS (
  SELECT file_name, line_no, received_at, label_period AS Period, fields[2] AS OrgCode,
         fields[3] AS ParentOrg, fields[4] AS OrgName,
         {", ".join(f"{_count_sql(f'fields[{i + 5}]')} AS {m}" for i, m in enumerate(MEASURES))}
  FROM classified WHERE outcome = 'accepted')
"""

FILE_MONTH_SQL = (
    "CASE WHEN list_position(" + _MONTHS_LIST + ", upper(regexp_extract(file_name, "
    "'Monthly-AE-([A-Za-z]+)-([0-9]{4})([^0-9]|$)', 1))) > 0 THEN "
    "regexp_extract(file_name, 'Monthly-AE-([A-Za-z]+)-([0-9]{4})([^0-9]|$)', 2) || '-' || "
    "lpad(CAST(list_position(" + _MONTHS_LIST + ", upper(regexp_extract(file_name, "
    "'Monthly-AE-([A-Za-z]+)-([0-9]{4})([^0-9]|$)', 1))) AS VARCHAR), 2, '0') END")

_FIRST_SEEN_SQL = """
first AS (
  SELECT * FROM accepted
  QUALIFY row_number() OVER (PARTITION BY Period, OrgCode
                             ORDER BY received_at, file_name, line_no) = 1)
"""

PARSE_RELEASES_SQL = CLASSIFIED_LINES_SQL + "SELECT * FROM accepted"

REFRESH_REJECTS_SQL = CLASSIFIED_LINES_SQL + """
SELECT file_name, line_no, raw_text, why AS reason FROM classified WHERE outcome = 'rejected'
"""

NORMALISE_PERIODS_SQL = CLASSIFIED_LINES_SQL + """
SELECT DISTINCT label, label_period AS period FROM classified
WHERE outcome IN ('accepted', 'rejected') AND label IS NOT NULL
"""

MEASURE_PARSE_AUDIT_SQL = CLASSIFIED_LINES_SQL + """
, cells AS (
  SELECT file_name, m.measure, m.value
  FROM classified,
       (SELECT unnest(""" + "[" + ", ".join(f"'{m}'" for m in MEASURES) + """]) AS measure,
               unnest(generate_series(5, 22)) AS pos) m0,
       LATERAL (SELECT m0.measure AS measure, fields[m0.pos] AS value) m
  WHERE outcome = 'accepted')
SELECT file_name, measure,
       count(*) FILTER (WHERE value IS NULL) AS blank,
       count(*) FILTER (WHERE value IS NOT NULL AND """ + _count_sql("value") + """ IS NULL)
         AS unreadable
FROM cells GROUP BY file_name, measure
HAVING count(*) FILTER (WHERE value IS NULL) > 0
    OR count(*) FILTER (WHERE value IS NOT NULL AND """ + _count_sql("value") + """ IS NULL) > 0
"""

RELEASE_FILE_PROFILE_SQL = CLASSIFIED_LINES_SQL + """
SELECT file_name, min(received_at) AS received_at, count(*) AS lines,
       count(*) FILTER (WHERE outcome = 'blank') AS blank,
       count(*) FILTER (WHERE outcome = 'total') AS totals,
       count(*) FILTER (WHERE outcome = 'accepted') AS accepted,
       count(*) FILTER (WHERE outcome = 'rejected') AS rejected,
       bool_and(suffix(raw_text, chr(13))) AS crlf,
       min(CASE WHEN outcome = 'accepted' THEN label_period END) AS min_period,
       max(CASE WHEN outcome = 'accepted' THEN label_period END) AS max_period
FROM classified GROUP BY file_name
"""

RELEASE_TOTAL_RECONCILIATION_SQL = CLASSIFIED_LINES_SQL + """
, cells AS (
  SELECT file_name, line_no, outcome, m0.measure, """ + _count_sql("fields[m0.pos]") + """ AS v
  FROM classified,
       (SELECT unnest(""" + "[" + ", ".join(f"'{m}'" for m in MEASURES) + """]) AS measure,
               unnest(generate_series(5, 22)) AS pos) m0
  WHERE outcome IN ('total', 'accepted')),
firsttotal AS (
  SELECT file_name, min(line_no) AS line_no FROM classified WHERE outcome = 'total'
  GROUP BY file_name)
SELECT c.file_name, c.measure,
       max(CASE WHEN c.outcome = 'total' AND c.line_no = t.line_no THEN c.v END) AS total_line,
       CAST(coalesce(sum(CASE WHEN c.outcome = 'accepted' THEN coalesce(c.v, 0) END), 0)
            AS BIGINT) AS line_sum,
       max(CASE WHEN c.outcome = 'total' AND c.line_no = t.line_no THEN c.v END)
         - CAST(coalesce(sum(CASE WHEN c.outcome = 'accepted' THEN coalesce(c.v, 0) END), 0)
                AS BIGINT) AS difference
FROM cells c LEFT JOIN firsttotal t ON t.file_name = c.file_name
GROUP BY c.file_name, c.measure
"""

LATE_ROWS_SQL = CLASSIFIED_LINES_SQL + """
, fm AS (SELECT *, """ + FILE_MONTH_SQL + """ AS file_month FROM accepted)
SELECT file_name, line_no, OrgCode, Period, file_month,
       CAST((CAST(substr(file_month, 1, 4) AS INTEGER) * 12 + CAST(substr(file_month, 6, 2) AS INTEGER))
          - (CAST(substr(Period, 1, 4) AS INTEGER) * 12 + CAST(substr(Period, 6, 2) AS INTEGER))
          AS INTEGER) AS months_late
FROM fm WHERE file_month IS NOT NULL AND Period < file_month
"""

LATE_FILES_SQL = """
WITH f AS (
  SELECT file_name, min(received_at) AS received_at,
         """ + FILE_MONTH_SQL + """ AS file_month
  FROM release_lines GROUP BY file_name)
SELECT a.file_name, a.file_month, a.received_at, count(*) AS overtaken_by
FROM f a JOIN f b ON b.file_month > a.file_month AND b.received_at < a.received_at
WHERE a.file_month IS NOT NULL
GROUP BY a.file_name, a.file_month, a.received_at
"""

DUPLICATE_RELEASE_LINES_SQL = """
SELECT file_name, raw_text, count(DISTINCT line_no) AS copies, min(line_no) AS first_line
FROM release_lines WHERE raw_text <> '' AND raw_text <> chr(13)
GROUP BY file_name, raw_text HAVING count(DISTINCT line_no) >= 2
"""

NEW_ORGANISATION_CODES_SQL = CLASSIFIED_LINES_SQL + """
, unknown AS (SELECT * FROM accepted a
              WHERE NOT EXISTS (SELECT 1 FROM org_register o WHERE o.OrgCode = a.OrgCode))
SELECT OrgCode,
       arg_min(file_name, (received_at, file_name, line_no)) AS first_file,
       arg_min(line_no, (received_at, file_name, line_no)) AS first_line,
       min(received_at) AS first_received_at,
       count(*) AS lines
FROM unknown GROUP BY OrgCode
"""

PENDING_FACT_KEYS_SQL = CLASSIFIED_LINES_SQL + """
SELECT Period, count(DISTINCT OrgCode) AS new_keys, count(*) AS lines
FROM accepted a
WHERE NOT EXISTS (SELECT 1 FROM monthly_facts f
                  WHERE f.Period = a.Period AND f.OrgCode = a.OrgCode)
GROUP BY Period
"""

_CHANGED_SQL = " + ".join(
    f"CAST(a.{m} IS DISTINCT FROM b.{m} AS INTEGER)" for m in MEASURES)

IGNORED_REVISIONS_SQL = CLASSIFIED_LINES_SQL + "," + _FIRST_SEEN_SQL + f"""
SELECT a.Period, a.OrgCode, a.file_name, a.line_no, b.file_name AS first_file,
       b.line_no AS first_line, CAST({_CHANGED_SQL} AS INTEGER) AS changed
FROM accepted a JOIN first b ON a.Period = b.Period AND a.OrgCode = b.OrgCode
WHERE NOT (a.file_name = b.file_name AND a.line_no = b.line_no) AND ({_CHANGED_SQL}) > 0
"""

ORGANISATION_RENAMES_SQL = CLASSIFIED_LINES_SQL + """
, pairs AS (
  SELECT OrgCode, ParentOrg, OrgName,
         min((received_at, file_name, line_no)) AS first, count(*) AS lines
  FROM accepted GROUP BY OrgCode, ParentOrg, OrgName),
w AS (SELECT *, count(*) OVER (PARTITION BY OrgCode) AS versions,
             min(first) OVER (PARTITION BY OrgCode) AS earliest FROM pairs)
SELECT OrgCode, ParentOrg, OrgName, first[2] AS first_file, first[3] AS first_line, lines,
       first = earliest AS kept
FROM w WHERE versions > 1
"""

_STORED_CHANGED = " + ".join(
    f"CAST(s.{m} IS DISTINCT FROM b.{m} AS INTEGER)" for m in MEASURES)
_STORED_NAMES = "list_filter([" + ", ".join(
    f"CASE WHEN s.{m} IS DISTINCT FROM b.{m} THEN '{m}' END" for m in MEASURES) + "], lambda x: x IS NOT NULL)"

STORED_VS_RELEASE_MISMATCHES_SQL = CLASSIFIED_LINES_SQL + "," + _FIRST_SEEN_SQL + f"""
SELECT s.Period, s.OrgCode, b.file_name, b.line_no, CAST({_STORED_CHANGED} AS INTEGER) AS changed,
       {_STORED_NAMES} AS measures
FROM monthly_facts s JOIN first b ON s.Period = b.Period AND s.OrgCode = b.OrgCode
WHERE ({_STORED_CHANGED}) > 0
"""

EXACT_DISTINCT_ORGS_BY_PERIOD_SQL = CLASSIFIED_LINES_SQL + """
SELECT Period, count(DISTINCT OrgCode) AS organisations FROM accepted GROUP BY Period
"""

FACT_REVISION_HISTORY_SQL = CLASSIFIED_LINES_SQL + f"""
, published AS (
  SELECT * FROM accepted
  QUALIFY row_number() OVER (PARTITION BY Period, OrgCode, received_at ORDER BY file_name DESC, line_no DESC) = 1),
compared AS (
  SELECT *, row({", ".join(MEASURES)}) AS figures,
         lag(row({", ".join(MEASURES)})) OVER (PARTITION BY Period, OrgCode ORDER BY received_at) AS before
  FROM published),
versions AS (SELECT * FROM compared WHERE before IS NULL OR figures IS DISTINCT FROM before)
SELECT Period, OrgCode, row_number() OVER w AS version, received_at AS valid_from,
       lead(received_at) OVER w AS valid_to, {", ".join(MEASURES)}
FROM versions WINDOW w AS (PARTITION BY Period, OrgCode ORDER BY received_at)
"""
