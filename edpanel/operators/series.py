"""Per-entity monthly series: nesting and calendar-aware comparisons.

Each entity has at most one row per month, so a series is bounded by the
calendar.  Comparisons with earlier months use range frames over a month
index, so a skipped month breaks the chain instead of reaching further back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edpanel.functions.periods import month_index
from edpanel.schema import ENTITY, PERIOD


def series_by_entity(facts: DataFrame, value: Column, name: str,
                     entity: str = ENTITY, period: str = PERIOD) -> DataFrame:
    """One row per (entity, period) with ``value`` summed under ``name``."""
    return facts.groupBy(entity, period).agg(F.sum(value).alias(name))


def collect_series_map(series: DataFrame, value: str, entity: str = ENTITY,
                       period: str = PERIOD, name: str = "series") -> DataFrame:
    """Each entity's series as a map from period to value, in period order."""
    entries = F.sort_array(F.collect_list(F.struct(F.col(period), F.col(value))))
    return series.groupBy(entity).agg(F.map_from_entries(entries).alias(name))


def collect_series_arrays(series: DataFrame, value: str, entity: str = ENTITY,
                          period: str = PERIOD, periods_name: str = "periods",
                          values_name: str = "values") -> DataFrame:
    """Each entity's series as parallel period and value lists, nulls kept."""
    rows = F.sort_array(F.collect_list(F.struct(F.col(period).alias("p"),
                                                F.col(value).alias("v"))))
    return (series.groupBy(entity).agg(rows.alias("_rows"))
            .select(entity, F.col("_rows.p").alias(periods_name),
                    F.col("_rows.v").alias(values_name)))


def _month_window(entity: str, period: str, start: int, end: int):
    return (Window.partitionBy(entity).orderBy(month_index(F.col(period)))
            .rangeBetween(start, end))


def value_months_before(value: str, months: int, entity: str = ENTITY,
                        period: str = PERIOD) -> Column:
    """The same entity's ``value`` exactly ``months`` calendar months earlier."""
    return F.max(F.col(value)).over(_month_window(entity, period, -months, -months))


def trailing_window(entity: str = ENTITY, period: str = PERIOD, months: int = 3):
    """This month and the ``months - 1`` calendar months before it."""
    return _month_window(entity, period, -(months - 1), 0)
