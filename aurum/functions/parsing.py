"""Lenient parsing of text cells into dates and prices.

Bad values become NULL instead of failing the job. Both casts are guarded by a
regular expression, because Spark's own casts accept text such as
``2024-01-05 junk`` (as a date) or ``1d`` (as a double).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A stored date: YYYY-MM-DD, optionally followed by one space and HH:MM:SS.
DATE_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"
# A stored price: optional minus sign, digits, optionally a point and more digits.
NUMBER_TEXT_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date_text(c: Column | str, formats: tuple[str, ...] = ()) -> Column:
    """Parse a stored date; NULL for anything that is not a real YYYY-MM-DD day.

    ``formats`` adds Spark datetime patterns (such as ``dd/MM/yyyy``) tried in
    order, strictly, when the text is not an ISO date.
    """
    t = F.trim(_col(c))
    iso = F.when(t.rlike(DATE_TEXT_PATTERN), F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd"))
    if not formats:
        return iso
    return F.coalesce(iso, *[F.try_to_date(t, f) for f in formats])


def parse_price_text(c: Column | str) -> Column:
    """Parse a stored price; NULL for NaN, n/a, empty, 1d and other non-numbers."""
    t = F.trim(_col(c))
    return F.when(t.rlike(NUMBER_TEXT_PATTERN), t.try_cast("double"))


def is_usable_number(c: Column | str) -> Column:
    """True when the value is neither NULL nor NaN."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c)
