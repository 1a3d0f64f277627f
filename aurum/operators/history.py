"""Typing and cleaning the stored daily history.

The stored table keeps dates and prices as text, written by people and tools
over the years. Cleaning keeps rows with a real date on or before ``as_of``
and at least one price, one row per symbol and date (the lowest ``row_no``).
Loading deduplicates dates *before* prices are checked, exactly as the
reading step of the refresh does, so a priceless first row can hide a later
good one; ``clean_history`` checks prices first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aurum.functions.parsing import parse_date_text, parse_price_text
from aurum.functions.pricing import PRICE_COLUMNS

_PRICES = list(PRICE_COLUMNS)


def _any_price():
    """True when at least one of the four prices is present."""
    present = F.col(_PRICES[0]).isNotNull()
    for c in _PRICES[1:]:
        present = present | F.col(c).isNotNull()
    return present


def parse_history(history: DataFrame) -> DataFrame:
    """Type every stored row without dropping any; bad values become NULL beside the text."""
    date = parse_date_text("date")
    return history.select(
        "row_no",
        "symbol",
        F.col("date").alias("date_text"),
        date.alias("date"),
        date.isNotNull().alias("date_ok"),
        *[parse_price_text(c).alias(c) for c in _PRICES],
        "note",
    )


def _first_row_per_day(df: DataFrame) -> DataFrame:
    """Keep the lowest ``row_no`` per symbol and date, as one aggregation (no sort)."""
    first = F.min(F.struct("row_no", *_PRICES))
    return (
        df.groupBy("symbol", "date")
        .agg(first.alias("_first"))
        .select("symbol", "date", *[F.col(f"_first.{c}").alias(c) for c in _PRICES])
    )


def clean_history(history: DataFrame, as_of: dt.date) -> DataFrame:
    """Typed daily rows: valid dates, parsed prices, no priceless, future or repeated days."""
    typed = history.select(
        "row_no", "symbol", parse_date_text("date").alias("date"),
        *[parse_price_text(c).alias(c) for c in _PRICES])
    kept = typed.where(F.col("date").isNotNull() & _any_price() & (F.col("date") <= F.lit(as_of)))
    return _first_row_per_day(kept)


def clean_typed_daily(daily: DataFrame, as_of: dt.date) -> DataFrame:
    """Cleaning rules for an already typed daily table (``symbol, date`` and four prices).

    Rows without a date or price and rows after ``as_of`` go; one row per day
    stays, the first in (date, prices) order. Idempotent.
    """
    kept = daily.where(F.col("date").isNotNull() & _any_price() & (F.col("date") <= F.lit(as_of)))
    first = F.min(F.struct(*_PRICES))
    return (kept.groupBy("symbol", "date").agg(first.alias("_f"))
            .select("symbol", "date", *[F.col(f"_f.{c}").alias(c) for c in _PRICES]))


def load_history(history: DataFrame, as_of: dt.date) -> DataFrame:
    """The stored table as the refresh loads it: dedupe dates first, then check prices."""
    dated = history.select("row_no", "symbol", parse_date_text("date").alias("date"), *_PRICES)
    first = dated.where(F.col("date").isNotNull()).transform(_first_row_per_day)
    typed = first.select("symbol", "date", *[parse_price_text(c).alias(c) for c in _PRICES])
    return typed.where(_any_price() & (F.col("date") <= F.lit(as_of)))


def history_quarantine(history: DataFrame, as_of: dt.date) -> DataFrame:
    """Every stored row that cleaning drops, with the first reason that applies.

    Reasons, in order: ``bad_date``, ``no_price``, ``future``, ``duplicate``
    (a row of the same symbol and date that passed the earlier checks has a
    lower ``row_no``).
    """
    typed = history.select(
        "row_no", "symbol", F.col("date").alias("date_text"), parse_date_text("date").alias("date"),
        *[parse_price_text(c).alias(c) for c in _PRICES])
    early = (
        F.when(F.col("date").isNull(), F.lit("bad_date"))
        .when(~_any_price(), F.lit("no_price"))
        .when(F.col("date") > F.lit(as_of), F.lit("future"))
    )
    checked = typed.select("row_no", "symbol", "date_text", "date", early.alias("early"))
    passing = checked.where(F.col("early").isNull())
    # The first row of each day comes from an aggregation (combined map-side), and the
    # others are found by an equi-join, so a day repeated many times is never ranked
    # inside one task.
    firsts = passing.groupBy("symbol", "date").agg(F.min("row_no").alias("_first"))
    duplicates = (
        passing.join(firsts, ["symbol", "date"])
        .where(F.col("row_no") > F.col("_first"))
        .select("row_no", "symbol", "date_text", F.lit("duplicate").alias("reason"))
    )
    failed = checked.where(F.col("early").isNotNull()).select(
        "row_no", "symbol", "date_text", F.col("early").alias("reason"))
    return failed.unionByName(duplicates)


def history_positions(daily: DataFrame) -> DataFrame:
    """Number each symbol's rows from zero in date order, as the stored table is sorted."""
    position = F.row_number().over(Window.partitionBy("symbol").orderBy("date")) - 1
    return daily.select("symbol", "date", position.cast("long").alias("position"), *_PRICES)


def high_water_mark(daily: DataFrame) -> DataFrame:
    """Per symbol: first stored day, latest stored day (the mark) and row count."""
    return daily.groupBy("symbol").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("high_water_mark"),
        F.count(F.lit(1)).alias("n_rows"),
    )
