"""Schemas of the release lines, the organisation dimension and the fact panel.

A release file is CSV bound by position: period label, organisation code,
parent organisation, organisation name, then eighteen activity counts.
The stored tables keep the counts as 64-bit integers.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The eighteen activity counts of a release line and of the fact table, in file order.
MEASURES = [
    "AttType1", "AttType2", "AttOther",
    "AttBookedType1", "AttBookedType2", "AttBookedOther",
    "AttOver4Type1", "AttOver4Type2", "AttOver4Other",
    "AttOver4BookedType1", "AttOver4BookedType2", "AttOver4BookedOther",
    "FourtoTwelve", "Twelveplus",
    "EmergencyType1", "EmergencyType2", "EmergencyOther", "Other",
]

# The measures that make up the emergency total ("Other" is not part of it).
EMERGENCY_MEASURES = ["EmergencyType1", "EmergencyType2", "EmergencyOther"]
ATTENDANCE_MEASURES = ["AttType1", "AttType2", "AttOther"]
OVER_FOUR_MEASURES = ["AttOver4Type1", "AttOver4Type2", "AttOver4Other"]

LONG_WAIT = "Twelveplus"
ENTITY = "OrgCode"
PERIOD = "Period"

# Positional field names of one raw release line (22 fields).
RAW_FIELDS = ["PeriodLabel", "OrgCode", "ParentOrg", "OrgName"] + MEASURES
RAW_FIELD_COUNT = len(RAW_FIELDS)

RAW_LINE_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType(), True) for name in RAW_FIELDS]
)

# One row per text line of a release file, with its position and arrival time.
RELEASE_LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType(), False),
    T.StructField("line_no", T.LongType(), False),
    T.StructField("received_at", T.TimestampType(), False),
    T.StructField("raw_text", T.StringType(), False),
])

ORGANISATION_SCHEMA = T.StructType([
    T.StructField("OrgCode", T.StringType(), True),
    T.StructField("ParentOrg", T.StringType(), True),
    T.StructField("OrgName", T.StringType(), True),
])

FACT_SCHEMA = T.StructType(
    [T.StructField("Period", T.StringType(), True),
     T.StructField("OrgCode", T.StringType(), True)]
    + [T.StructField(m, T.LongType(), True) for m in MEASURES]
)

FACT_COLUMNS = [f.name for f in FACT_SCHEMA.fields]
ORGANISATION_COLUMNS = [f.name for f in ORGANISATION_SCHEMA.fields]

REJECT_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType(), True),
    T.StructField("line_no", T.LongType(), True),
    T.StructField("raw_text", T.StringType(), True),
    T.StructField("reason", T.StringType(), True),
])

# Arrival order of release lines: which copy of a key was seen first.
ARRIVAL_ORDER = ["received_at", "file_name", "line_no"]
