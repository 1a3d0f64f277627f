"""Calendar operators: spines, alignment, forward fill and interpolation.

A daily series covers every calendar day, weekends included, from its first
quoted day through an end date. Instead of building a spine and joining the
closes onto it, each quoted day is expanded over the days until the next
quoted day (``lead`` + ``explode(sequence(...))``): one window over at most
one row per day and symbol, and no join. Windows are always partitioned by
symbol, and their input is bounded by the calendar, not by quote volume.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aurum.operators.quotes import daily_last_close, in_day_range, series_start


def by_symbol(order: str = "date"):
    return Window.partitionBy("symbol").orderBy(order)


def fill_forward(closes: DataFrame, end: dt.date | Column, carry: Sequence[str] = ("close",),
                 within: Sequence[str] = ("symbol",)) -> DataFrame:
    """Carry each row's values forward, day by day, until the symbol's next row or ``end``.

    ``closes`` has one row per symbol and date, all on or before ``end``, a
    day or a column. Returns ``symbol, date, source_date`` and the ``carry``
    columns, one row per calendar day from each symbol's first date through
    ``end``. ``within`` names what makes a series, if not the symbol alone.
    """
    nxt = F.lead("date").over(Window.partitionBy(*within).orderBy("date"))
    spans = closes.select("symbol", "date", *carry,
                          F.coalesce(F.date_sub(nxt, 1), F.lit(end)).alias("_until"))
    return spans.select(
        "symbol",
        F.explode(F.sequence(F.col("date"), F.col("_until"))).alias("date"),
        F.col("date").alias("source_date"),
        *carry,
    )


def quoted_closes(quotes: DataFrame, start: dt.date, end: dt.date, order_cols=("ts", "seq"),
                  price: str = "close") -> DataFrame:
    """Daily closes of usable quotes whose day lies from ``start`` through ``end``."""
    return daily_last_close(in_day_range(quotes, start, end), order_cols, price)


def calendar_spine(quotes: DataFrame, start: dt.date, as_of: dt.date) -> DataFrame:
    """Every calendar day from each symbol's series start through ``as_of``."""
    starts = series_start(quotes, start, as_of)
    return starts.select("symbol", F.explode(F.sequence("series_start", F.lit(as_of))).alias("date"))


def forward_fill_closes(quotes: DataFrame, start: dt.date, as_of: dt.date) -> DataFrame:
    """Each day's close carried from the latest quoted day on or before it, with that day."""
    filled = fill_forward(quoted_closes(quotes, start, as_of), as_of)
    return filled.select("symbol", "date", "close", "source_date")


def align_to_calendar(quotes: DataFrame, start: dt.date, as_of: dt.date) -> DataFrame:
    """Each spine day with its own daily close, NULL on days without a quote."""
    filled = fill_forward(quoted_closes(quotes, start, as_of), as_of)
    quoted = F.col("date") == F.col("source_date")
    return filled.select("symbol", "date", F.when(quoted, F.col("close")).alias("close"),
                         quoted.alias("is_quoted"))


def interpolate_closes(closes: DataFrame, end: dt.date) -> DataFrame:
    """Straight-line interpolation by day between consecutive closes, flat after the last.

    ``closes`` has one row per symbol and date on or before ``end``.
    Returns ``symbol, date, close`` for every day from the first date to ``end``.
    """
    w = by_symbol()
    nxt_date = F.lead("date").over(w)
    nxt_close = F.lead("close").over(w)
    spans = closes.select("symbol", "date", "close", nxt_date.alias("b"), nxt_close.alias("cb"))
    last_day = F.coalesce(F.date_sub("b", 1), F.lit(end))
    days = spans.select("symbol", F.col("date").alias("a"), F.col("close").alias("ca"), "b", "cb",
                        F.explode(F.sequence(F.col("date"), last_day)).alias("date"))
    step = (F.col("cb") - F.col("ca")) * F.datediff("date", "a") / F.datediff("b", "a")
    value = F.when(F.col("b").isNull() | (F.col("date") == F.col("a")), F.col("ca")).otherwise(
        F.col("ca") + step)
    return days.select("symbol", "date", value.alias("close"))


def interpolate_gaps(quotes: DataFrame, start: dt.date, as_of: dt.date) -> DataFrame:
    """Interpolated close for every spine day of every symbol."""
    return interpolate_closes(quoted_closes(quotes, start, as_of), as_of)


def gap_report(quotes: DataFrame, start: dt.date, as_of: dt.date) -> DataFrame:
    """Per symbol: days in the filled series, quoted and carried days, and the longest gap.

    Worked out from the quoted days alone: the gap after a quoted day runs to
    the day before the next one, or to ``as_of`` after the last.
    """
    closes = quoted_closes(quotes, start, as_of)
    nxt = F.lead("date").over(by_symbol())
    gaps = closes.select(
        "symbol", "date",
        (F.datediff(F.coalesce(nxt, F.date_add(F.lit(as_of), 1)), F.col("date")) - 1).alias("gap"),
    )
    epoch = F.lit(dt.date(1970, 1, 1))
    best = F.max(F.struct(F.col("gap"), (-F.datediff(F.date_add("date", 1), epoch)).alias("neg_start")))
    agg = gaps.groupBy("symbol").agg(
        F.min("date").alias("first"), F.count(F.lit(1)).alias("n_quoted"), best.alias("best"))
    n_days = (F.datediff(F.lit(as_of), F.col("first")) + 1).cast("long")
    longest = F.col("best.gap").cast("long")
    return agg.select(
        "symbol",
        n_days.alias("n_days"),
        "n_quoted",
        (n_days - F.col("n_quoted")).alias("n_carried"),
        longest.alias("longest_gap"),
        F.when(longest > 0, F.date_add(epoch, -F.col("best.neg_start"))).alias("longest_gap_start"),
    )
