"""First-seen selection: keep, per key, the values of its earliest row.

``min_by`` over one struct keeps all values from the same row.  It is an
ordinary aggregate with a partial (map-side) step, so a key carried by a
large share of the rows is reduced inside each task before the shuffle and
never gathers in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edpanel.schema import ARRIVAL_ORDER


def first_seen(df: DataFrame, keys: Sequence[str], values: Sequence[str],
               order: Sequence[str] = ARRIVAL_ORDER, keep_order: bool = False) -> DataFrame:
    """One row per ``keys`` with ``values`` of the row that is least in ``order``.

    With ``keep_order`` the winning row's order columns are returned too.
    """
    carried = list(values) + ([c for c in order if c not in values] if keep_order else [])
    picked = F.min_by(F.struct(*[F.col(c) for c in carried]),
                      F.struct(*[F.col(c) for c in order]))
    return (df.groupBy(*keys).agg(picked.alias("_first"))
              .select(*keys, *[F.col(f"_first.{c}").alias(c) for c in carried]))
