"""Column functions: period labels, month arithmetic, counts and CSV fields."""

from edpanel.functions.csv_fields import split_line, strip_one_cr
from edpanel.functions.measures import (
    attendances,
    emergency_total,
    over_four_hours,
    to_count,
)
from edpanel.functions.periods import (
    MONTH_NAMES,
    add_months_to_period,
    file_month,
    month_index,
    month_name,
    normalise_period,
    period_to_date,
    publication_folder,
)

__all__ = [
    "MONTH_NAMES", "add_months_to_period", "attendances", "emergency_total",
    "file_month", "month_index", "month_name", "normalise_period",
    "over_four_hours", "period_to_date", "publication_folder", "split_line",
    "strip_one_cr", "to_count",
]
