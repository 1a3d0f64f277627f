"""Joins against dimension tables, broadcasting only sides of checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Size in bytes, written as text, up to which a dimension side is sent to every task.
BROADCAST_MAX_BYTES = 64 * 1024 * 1024
# More rows than this are not even measured.
_MEASURED_ROWS = 1_000_000


def fits_in(df: DataFrame, max_bytes: int) -> bool:
    """True when all rows of ``df`` together, written as text, take at most ``max_bytes``.

    Reads at most a million rows; a table with more does not fit.
    """
    size = F.sum(F.octet_length(F.to_json(F.struct("*"))))
    rows, total = df.limit(_MEASURED_ROWS + 1).agg(F.count(F.lit(1)), size).first()
    return rows <= _MEASURED_ROWS and (total or 0) <= max_bytes


def sized_broadcast(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast when it is measured to be small.

    Beyond the limit the join stays a shuffle join, where adaptive execution
    splits skewed partitions.
    """
    return F.broadcast(df) if fits_in(df, max_bytes) else df
