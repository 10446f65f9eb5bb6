"""Text cleaning and labelling."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that a pandas-style CSV reader turns into a missing value in the zone file.
DEFAULT_NULL_TOKENS: tuple[str, ...] = ("NA", "N/A", "")

UNKNOWN_LABEL = "Unknown"


def null_tokens(col: Column | str, tokens: Iterable[str] = DEFAULT_NULL_TOKENS) -> Column:
    """Null when the text equals one of ``tokens`` exactly (case and blanks count)."""
    c = F.col(col) if isinstance(col, str) else col
    tokens = list(tokens)
    if not tokens:
        return c
    return F.when(~c.isin(tokens) | c.isNull(), c)


def or_unknown(col: Column | str) -> Column:
    """Replace a missing name with ``Unknown``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c, F.lit(UNKNOWN_LABEL))


def route_label(pickup_name: Column | str, dropoff_name: Column | str) -> Column:
    """``pickup/drop-off`` with missing names shown as ``Unknown``."""
    return F.concat(or_unknown(pickup_name), F.lit("/"), or_unknown(dropoff_name))


def month_day_label(ts: Column | str) -> Column:
    """A time as ``jan-15``: lower-case month abbreviation and two-digit day."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.lower(F.date_format(c, "MMM-dd"))
