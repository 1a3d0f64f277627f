"""Data-quality checks and reports.

Checks flag rows and never drop them; reports summarise per symbol, batch or
instrument. Heavy inputs (raw quotes) are always reduced by an aggregation
with map-side combining before they meet another table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aurum.functions.parsing import is_usable_number
from aurum.functions.pricing import PRICE_COLUMNS
from aurum.operators.calendar import by_symbol
from aurum.operators.joins import sized_broadcast
from aurum.operators.quotes import ts_literal

_PRICES = list(PRICE_COLUMNS)


def validate_prices(daily: DataFrame) -> DataFrame:
    """Add ``is_valid``: false when any non-null price is zero or negative."""
    bad = F.lit(False)
    for c in _PRICES:
        bad = bad | F.coalesce(F.col(c) <= 0, F.lit(False))
    return daily.select("symbol", "date", *_PRICES, (~bad).alias("is_valid"))


def detect_jumps(closes: DataFrame, threshold: float = 0.10) -> DataFrame:
    """Flag closes whose change from the previous quoted day exceeds ``threshold``.

    ``closes`` has one row per symbol and quoted day. The change is NULL for
    the first day and when the previous close is zero; such rows are not jumps.
    """
    prev = F.lag("close").over(by_symbol())
    with_prev = closes.select("symbol", "date", "close", prev.alias("prev_close"))
    change = F.try_divide(F.col("close") - F.col("prev_close"), F.col("prev_close"))
    with_change = with_prev.select("*", F.when(F.col("prev_close") != 0, change).alias("change"))
    return with_change.select(
        "*", F.coalesce(F.abs("change") > F.lit(threshold), F.lit(False)).alias("is_jump"))


def daily_completeness(daily: DataFrame) -> DataFrame:
    """Per symbol: first and last day, expected and present days, missing days."""
    agg = daily.groupBy("symbol").agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"),
                                      F.count(F.lit(1)).alias("present_days"))
    expected = (F.datediff("last_date", "first_date") + 1).cast("long")
    return agg.select(
        "symbol", "first_date", "last_date", expected.alias("expected_days"), "present_days",
        (expected - F.col("present_days")).alias("missing_days"),
        (expected == F.col("present_days")).alias("is_complete"),
    )


def missing_days(daily: DataFrame) -> DataFrame:
    """Calendar days strictly inside each symbol's stored span that have no row."""
    nxt = F.lead("date").over(by_symbol())
    spans = daily.select("symbol", "date", nxt.alias("nxt")).where(
        F.datediff("nxt", "date") > 1)
    holes = spans.select("symbol", F.explode(F.sequence(F.date_add("date", 1), F.date_sub("nxt", 1)))
                         .alias("date"))
    return holes.select("symbol", "date", (F.weekday("date") + 1).alias("weekday"))


def gap_fill_plan(holes: DataFrame, quotes: DataFrame, start: dt.date) -> DataFrame:
    """``symbol, date, source_date``: the holes that quotes from ``start`` on can fill, and from which day.

    ``source_date`` is the latest quoted day on or before the hole. Holes and
    quoted days are merged in date order and every hole takes the last quoted
    day before it, so no pairs of days are formed and each symbol has at most
    two rows for a calendar day.
    """
    quoted = quotes.where(is_usable_number("close") & (F.col("ts") >= ts_literal(start))).select(
        "symbol", F.to_date("ts").alias("date")).distinct()
    merged = quoted.withColumn("quoted", F.col("date")).unionByName(holes.select("symbol", "date"), allowMissingColumns=True)
    so_far = Window.partitionBy("symbol").orderBy("date").rangeBetween(Window.unboundedPreceding, 0)
    source = F.max("quoted").over(so_far)
    return (merged.select("symbol", "date", "quoted", source.alias("source_date"))
            .where("quoted IS NULL AND source_date IS NOT NULL").select("symbol", "date", "source_date"))


def duplicate_quote_report(quotes: DataFrame) -> DataFrame:
    """Per batch: rows, distinct seq, repeated rows, and seq also delivered by another batch."""
    per_pair = quotes.groupBy("batch_id", "seq").agg(F.count(F.lit(1)).alias("copies"))
    batches_of_seq = F.count(F.lit(1)).over(Window.partitionBy("seq"))
    shared = per_pair.select("batch_id", "copies", (batches_of_seq > 1).alias("shared"))
    agg = shared.groupBy("batch_id").agg(
        F.sum("copies").cast("long").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct_seq"),
        F.count(F.when(F.col("shared"), 1)).alias("n_shared_seq"),
    )
    return agg.select("batch_id", "n_rows", "n_distinct_seq",
                      (F.col("n_rows") - F.col("n_distinct_seq")).alias("n_repeat_rows"), "n_shared_seq")


def batch_reconciliation(batches: DataFrame, quotes: DataFrame) -> DataFrame:
    """Each load batch's reported row count against the rows that landed."""
    landed = quotes.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows_landed"))
    retried = (batches.where(F.col("retry_of").isNotNull() & (F.col("retry_of") != F.col("batch_id")))
               .select(F.col("retry_of").alias("batch_id")).distinct()
               .withColumn("_retried", F.lit(True)))
    out = batches.join(landed, "batch_id", "left").join(retried, "batch_id", "left")
    rows_landed = F.coalesce(F.col("rows_landed"), F.lit(0)).cast("long")
    is_retried = F.coalesce(F.col("_retried"), F.lit(False))
    return out.select(
        "batch_id", "status", "rows_reported", rows_landed.alias("rows_landed"),
        F.when(F.col("rows_reported").isNotNull(), F.col("rows_reported") == rows_landed).alias("matches"),
        "retry_of", is_retried.alias("is_retried"),
    )


def instrument_coverage(instruments: DataFrame, quotes: DataFrame) -> DataFrame:
    """Per listed instrument: usable quote history and days quoted outside its listing."""
    base = quotes.where(is_usable_number("close")).select("symbol", "seq", F.to_date("ts").alias("day"))
    per_symbol = base.groupBy("symbol").agg(
        F.count_distinct("seq").alias("n_quotes"), F.min("day").alias("first_day"),
        F.max("day").alias("last_day"))
    days = base.select("symbol", "day").distinct()
    listing = instruments.select("symbol", "listed_on", "delisted_on")
    outside = (days.join(listing, "symbol")
               .where((F.col("day") < F.col("listed_on"))
                      | (F.col("delisted_on").isNotNull() & (F.col("day") > F.col("delisted_on"))))
               .groupBy("symbol").agg(F.count(F.lit(1)).alias("n_days_outside")))
    return (instruments.select("symbol").join(per_symbol, "symbol", "left")
            .join(outside, "symbol", "left")
            .select("symbol", F.coalesce("n_quotes", F.lit(0)).cast("long").alias("n_quotes"),
                    "first_day", "last_day",
                    F.coalesce("n_days_outside", F.lit(0)).cast("long").alias("n_days_outside")))


def stale_series(starts: DataFrame, as_of: dt.date, max_age_days: int = 30) -> DataFrame:
    """Symbols whose last quoted day is more than ``max_age_days`` before ``as_of``."""
    age = F.datediff(F.lit(as_of), F.col("last_quote_day"))
    return starts.select("symbol", "last_quote_day", age.alias("age_days")).where(
        F.col("age_days") > max_age_days)


def ignored_quote_audit(quotes: DataFrame, marks: DataFrame) -> DataFrame:
    """Per symbol: usable quotes dated on or before its mark, which a refresh never reads.

    ``marks`` has ``symbol, high_water_mark``. Measured small, they are joined
    while the quotes are scanned, so only ignored quotes are shuffled, once
    per (symbol, day, seq).
    """
    base = quotes.where(is_usable_number("close")).select("symbol", F.to_date("ts").alias("day"), "seq")
    hit = (base.join(sized_broadcast(marks.select("symbol", "high_water_mark")), "symbol")
           .where(F.col("day") <= F.col("high_water_mark")).select("symbol", "day", "seq").distinct())
    return hit.groupBy("symbol").agg(
        F.count_distinct("seq").alias("n_quotes"), F.count_distinct("day").alias("n_days"),
        F.min("day").alias("first_day"), F.max("day").alias("last_day"))
