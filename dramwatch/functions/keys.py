"""Normalising the identifiers the collectors write.

Collectors write serial numbers and host names with stray case and white
space.  Inventory stores serials upper case and host names lower case, so a
raw key matches after trimming spaces and tabs and fixing the case.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters trimmed from both ends of identifiers and categories.
TRIM_CHARS = " \t"

# Event times before this instant come from clocks that were reset.
CLOCK_RESET_BEFORE = "2010-01-01 00:00:00"


def trimmed(col: Column | str) -> Column:
    """Trim spaces and tabs from both ends."""
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(TRIM_CHARS))


def clean_serial(col: Column | str) -> Column:
    """Serial number as inventory stores it: trimmed and upper case."""
    return F.upper(trimmed(col))


def clean_hostname(col: Column | str) -> Column:
    """Host name as inventory stores it: trimmed and lower case."""
    return F.lower(trimmed(col))


def clean_category(col: Column | str) -> Column:
    """Ticket category compared case- and space-insensitively."""
    return F.lower(trimmed(col))


def is_clock_reset(col: Column | str) -> Column:
    """True for event times written by a reset clock."""
    c = F.col(col) if isinstance(col, str) else col
    return c < F.lit(CLOCK_RESET_BEFORE).cast("timestamp")
