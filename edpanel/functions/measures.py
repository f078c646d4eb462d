"""Reading counts from release text and combining measures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from edpanel.schema import ATTENDANCE_MEASURES, EMERGENCY_MEASURES, OVER_FOUR_MEASURES


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whole_suffix(text: Column | str) -> Column:
    """Trim spaces at both ends and drop one trailing ``.0``."""
    t = F.trim(_col(text))
    return F.when(t.endswith(".0"), F.substring(t, F.lit(1), F.length(t) - 2)).otherwise(t)


def is_whole_number_text(text: Column | str) -> Column:
    """True when the text is an optional minus followed by ASCII digits."""
    return _col(text).rlike(r"\A-?[0-9]+\z")


def to_count(text: Column | str) -> Column:
    """A release field as BIGINT: ``12``, `` 12 ``, ``12.0`` and ``-3`` read;
    empty, ``-``, ``1,234`` and ``7.5`` give null."""
    t = strip_whole_suffix(text)
    return F.when(is_whole_number_text(t), t.try_cast("bigint"))


def sum_nulls_as_zero(columns: list[str]) -> Column:
    total = F.lit(0).cast("bigint")
    for c in columns:
        total = total + F.coalesce(F.col(c), F.lit(0).cast("bigint"))
    return total


def emergency_total() -> Column:
    """EmergencyType1 + EmergencyType2 + EmergencyOther, nulls counted as 0."""
    return sum_nulls_as_zero(EMERGENCY_MEASURES)


def attendances() -> Column:
    return sum_nulls_as_zero(ATTENDANCE_MEASURES)


def over_four_hours() -> Column:
    return sum_nulls_as_zero(OVER_FOUR_MEASURES)
