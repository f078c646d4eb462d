"""Positional CSV splitting of release lines.

A release line is CSV with a comma separator, double-quote quoting and
doubled quotes inside quoted fields.  Fields keep their spaces and an empty
field is null.  Splitting uses Spark's own CSV parser (``from_csv``) with an
explicit 22-field string schema, so it runs in the JVM; a line with any other
field count is flagged through the corrupt-record column.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from edpanel.schema import RAW_FIELDS

CORRUPT_FIELD = "_wrong_field_count"

SPLIT_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType(), True) for name in RAW_FIELDS]
    + [T.StructField(CORRUPT_FIELD, T.StringType(), True)]
)

# Reader options: keep whitespace, treat a backslash as a plain character,
# and keep short or long lines with a flag instead of failing.
CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_FIELD,
}


#: The CSV parser stops with an error beyond 20,480 fields, so lines with more commas are cut after their 23rd field.
MOST_COMMAS = 20_000
#: 23 fields, where two quotes in a row have been masked: what stands between quotes may hold commas.
_FIELDS = r'(?:(?:[^",]*+"[^"]*+")*+[^",]*+(?:,|\z)){1,%d}+' % (len(RAW_FIELDS) + 1)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_one_cr(text: Column | str) -> Column:
    """The line without one trailing carriage return (CRLF files keep it)."""
    t = _col(text)
    return F.when(t.endswith("\r"), F.substring(t, F.lit(1), F.length(t) - 1)).otherwise(t)


def split_line(line: Column | str) -> Column:
    """A struct of the 22 positional string fields plus a wrong-count flag field.

    ``result[CORRUPT_FIELD]`` is non-null exactly when the line does not have
    22 fields.
    """
    text = _col(line)
    commas = F.length(text) - F.length(F.replace(text, F.lit(","), F.lit("")))
    masked = F.replace(text, F.lit('""'), F.lit("__"))
    first = F.substring(text, F.lit(1), F.length(F.regexp_extract(masked, _FIELDS, 0)))
    # Commas are counted only in lines long enough to hold that many.
    readable = F.when(F.octet_length(text) > MOST_COMMAS, F.when(commas > MOST_COMMAS, first).otherwise(text)).otherwise(text)
    return F.from_csv(readable, SPLIT_SCHEMA.simpleString(), CSV_OPTIONS)


def has_wrong_field_count(fields: Column) -> Column:
    return fields.getField(CORRUPT_FIELD).isNotNull()
