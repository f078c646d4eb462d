"""Month arithmetic on ``yyyy-MM`` strings and parsing of period labels.

Periods stay strings that sort chronologically.  Every function here returns
a Column built from Spark's own expressions, so it runs inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month names in calendar order; a period label must carry one in full.
MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]

# Month 0 of the month index used by trend slopes.
EPOCH_PERIOD = "2020-08"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_digits(name: Column | str) -> Column:
    """``01``-``12`` for a full English month name in any case, else null."""
    text = _col(name)
    digits = F.create_map(*[F.lit(x) for i, month in enumerate(MONTH_NAMES) for x in (month.upper(), f"{i + 1:02d}")])
    # Upper-casing in Unicode would turn some other letters into A-Z, so only ASCII names are looked up.
    return F.when(F.octet_length(text) == F.length(text), digits[F.upper(text)])


def is_four_digits(text: Column | str) -> Column:
    t = _col(text)
    return (F.length(t) == 4) & t.rlike(r"\A[0-9]{4}\z")


def normalise_period(label: Column | str) -> Column:
    """``EDSIT-AUGUST-2020`` to ``2020-08``.

    The label is split on ``-``; its second part must be a full English month
    name in any case and its third part exactly four digits.  The prefix and
    any later parts are ignored.  Anything else gives null.
    """
    parts = F.split(_col(label), "-", -1)
    year = F.get(parts, 2)
    return F.when(is_four_digits(year), F.concat(year, F.lit("-"), month_digits(F.get(parts, 1))))


def file_month(file_name: Column | str) -> Column:
    """Data month of a release file named ``Monthly-AE-{Month}-{yyyy}...``.

    The month name and four-digit year right after ``Monthly-AE-`` decide it;
    anything after the year (such as ``-revised.csv``) is ignored.
    """
    pattern = r"Monthly-AE-([A-Za-z]+)-([0-9]{4})(?![0-9])"
    month = month_digits(F.regexp_extract(_col(file_name), pattern, 1))
    year = F.regexp_extract(_col(file_name), pattern, 2)
    return F.when(year != "", F.concat(year, F.lit("-"), month))


def period_to_date(period: Column | str) -> Column:
    """First day of a ``yyyy-MM`` month as a DATE, null when not a real month."""
    p = _col(period)
    return F.when(p.rlike("^[0-9]{4}-(0[1-9]|1[0-2])$") & (F.length(p) == 7),
                  F.make_date(F.substring(p, 1, 4).cast("int"),
                              F.substring(p, 6, 2).cast("int"), F.lit(1)))


def month_index(period: Column | str, epoch: str = EPOCH_PERIOD) -> Column:
    """Whole months from ``epoch`` to ``period`` (the epoch itself is 0)."""
    p = _col(period)
    ey, em = int(epoch[:4]), int(epoch[5:7])
    return ((F.substring(p, 1, 4).cast("int") - ey) * 12
            + F.substring(p, 6, 2).cast("int") - em)


def add_months_to_period(period: Column | str, months: int | Column) -> Column:
    """The ``yyyy-MM`` month ``months`` after ``period`` (negative goes back)."""
    d = period_to_date(period)
    n = months if isinstance(months, Column) else F.lit(months)
    return F.date_format(F.add_months(d, n), "yyyy-MM")


def month_name(date: Column | str) -> Column:
    """English month name of a date, e.g. ``August``."""
    return F.date_format(_col(date), "MMMM")


def publication_folder(date: Column | str) -> Column:
    """``yyyy/MM`` of the month after ``date``: where its release is published."""
    return F.date_format(F.add_months(_col(date), 1), "yyyy/MM")
