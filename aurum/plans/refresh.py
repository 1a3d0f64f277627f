"""Incremental refresh of the stored daily table.

Each symbol's mark is its latest stored date. Its window starts the day after
the mark (or at ``fallback`` without stored rows) and ends at ``as_of``. Only
quotes inside the window are turned into new days; stored days are final.

By default the new series of a symbol starts at its first quoted day inside
the window, so days between the mark and that quote stay missing, exactly as
a scheduler running the job daily would leave them. With ``carry_in=True``
the fill is seeded with the last stored row, which keeps the timeline whole.

The marks are one row per symbol and are joined to the daily closes, never
collected to the driver.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aurum.functions.parsing import is_usable_number
from aurum.functions.pricing import PRICE_COLUMNS
from aurum.operators.calendar import fill_forward
from aurum.operators.quotes import daily_last_close, ts_literal
from aurum.plans.backfill import DEFAULT_START, price_rows, publish_tables, read_published
from aurum.sources.storage import is_committed, write_counted

log = logging.getLogger(__name__)

# Symbols that a refresh reads further back than the others, at most.
NAMED_SYMBOLS = 1000

_PRICES = list(PRICE_COLUMNS)


def marks_of(stored: DataFrame) -> DataFrame:
    """Per symbol: the latest stored date and that row's four prices."""
    last = F.max_by(F.struct(*_PRICES), "date")
    return stored.groupBy("symbol").agg(F.max("date").alias("mark"), last.alias("last"))


def closes_up_to(quotes: DataFrame, as_of: dt.date) -> DataFrame:
    """Daily closes of every usable quote dated on or before ``as_of``."""
    return daily_last_close(quotes.where(F.col("ts") < ts_literal(as_of + dt.timedelta(days=1))))


def unread_quotes(quotes: DataFrame, marks: DataFrame, fallback: dt.date = DEFAULT_START,
                  named: int = NAMED_SYMBOLS) -> DataFrame:
    """The quotes a refresh may need, by a filter that lets Parquet skip the rest.

    A joined mark cannot prune a scan, but literals can. Most symbols were
    refreshed lately, so all symbols are read from one recent day on, and only
    those whose windows start earlier, by name, from further back. A symbol
    without stored rows then costs its own row groups, not the whole history.

    Half of the quoted symbols, and ``named`` at most, are read by name; with
    more that lag, the common day moves back, so no needed quote is left out.
    The starts come from one pass over the symbol column and the marks.
    """
    first = F.coalesce(F.date_add("mark", 1), F.lit(fallback))
    starts = (quotes.select("symbol").distinct().join(marks.select("symbol", "mark"), "symbol", "left")
              .select("symbol", first.alias("start")).persist(StorageLevel.MEMORY_AND_DISK))
    earliest = starts.orderBy("start").limit(min(named, starts.count() // 2) + 1).collect()
    starts.unpersist()
    if not earliest:
        return quotes
    lowest, common = earliest[0].start, earliest[-1].start
    lagging = [row.symbol for row in earliest if row.start < common]
    needed = F.col("ts") >= ts_literal(common)
    if lagging:
        needed |= F.col("symbol").isin([s for s in lagging if s is not None])
    if None in lagging:
        needed |= F.col("symbol").isNull()
    return quotes.where((F.col("ts") >= ts_literal(lowest)) & needed)


def new_rows(closes: DataFrame, marks: DataFrame, as_of: dt.date, fallback: dt.date = DEFAULT_START,
             carry_in: bool = False) -> DataFrame:
    """Daily rows after each symbol's mark, from ``closes`` (``symbol, date, close``).

    ``marks`` comes from :func:`marks_of`. Returns the daily table's columns.
    """
    joined = closes.where(F.col("date") <= F.lit(as_of)).join(
        marks.select("symbol", "mark"), "symbol", "left")
    start = F.coalesce(F.date_add("mark", 1), F.lit(fallback))
    in_window = joined.where(F.col("date") >= start).select("symbol", "date", "close")
    priced = price_rows(in_window)
    if carry_in:
        seeds = marks.where(F.col("mark") < F.lit(as_of)).select(
            "symbol", F.col("mark").alias("date"), *[F.col(f"last.{c}").alias(c) for c in _PRICES])
        both = priced.withColumn("stored", F.lit(False)).unionByName(seeds.withColumn("stored", F.lit(True)))
        filled = fill_forward(both, as_of, carry=[*_PRICES, "stored"])
        # All days after a seed are new, only its own is not.
        return filled.where(~F.col("stored") | (F.col("date") > F.col("source_date"))).select("symbol", "date", *_PRICES)
    return fill_forward(priced, as_of, carry=_PRICES).select("symbol", "date", *_PRICES)


def incremental_new_rows(stored: DataFrame, quotes: DataFrame, as_of: dt.date,
                         fallback: dt.date = DEFAULT_START, carry_in: bool = False,
                         prune_scan: bool = False) -> DataFrame:
    """The rows an incremental refresh adds to ``stored`` (typed daily rows).

    With ``prune_scan`` only :func:`unread_quotes` are scanned, which costs one
    pass over the symbol column and one over the marks.
    """
    marks = marks_of(stored)
    if prune_scan:
        quotes = unread_quotes(quotes, marks, fallback)
    return new_rows(closes_up_to(quotes, as_of), marks, as_of, fallback, carry_in)


def refresh_plan(quotes: DataFrame, history_symbols: DataFrame, stored: DataFrame, as_of: dt.date,
                 fallback: dt.date = DEFAULT_START) -> DataFrame:
    """Per symbol of quotes or history: mark, window start, and whether a run has work.

    ``has_quotes`` is true when a usable quote falls from the window start
    through ``as_of``; that holds exactly when the symbol's latest usable
    quoted day on or before ``as_of`` is inside the window, so one
    aggregation of the quotes answers it for every symbol.
    """
    day = F.to_date("ts")
    latest = quotes.groupBy("symbol").agg(
        F.max(F.when(is_usable_number("close") & (day <= F.lit(as_of)), day)).alias("latest"))
    none_date = F.lit(None).cast("date")
    parts = (
        latest.select("symbol", "latest", none_date.alias("mark"))
        .unionByName(history_symbols.select("symbol", none_date.alias("latest"), none_date.alias("mark")))
        .unionByName(stored.groupBy("symbol").agg(F.max("date").alias("mark"))
                     .select("symbol", none_date.alias("latest"), "mark"))
    )
    per_symbol = parts.groupBy("symbol").agg(F.max("latest").alias("latest"), F.max("mark").alias("mark"))
    start = F.coalesce(F.date_add("mark", 1), F.lit(fallback))
    return per_symbol.select(
        "symbol",
        F.col("mark").alias("high_water_mark"),
        start.alias("window_start"),
        (start <= F.lit(as_of)).alias("needs_run"),
        F.coalesce(F.col("latest") >= start, F.lit(False)).alias("has_quotes"),
    )


def run_incremental_refresh(spark: SparkSession, stored: DataFrame, quotes: DataFrame,
                            as_of: dt.date, run_dir: str, fallback: dt.date = DEFAULT_START,
                            carry_in: bool = False, reads: tuple[str, ...] = ()) -> DataFrame:
    """Refresh and publish: append new days to ``stored`` and rewrite all three tables.

    The stored rows are loaded once and kept for the run; new rows are
    staged under ``run_dir`` and counted as they are written. A run
    restarted with the same ``run_dir`` reuses the staged rows once
    committed.
    When no symbol gains a row nothing is published and ``stored`` is
    returned as it is; otherwise daily, monthly and yearly tables are written
    under ``run_dir/published`` (never over a path in ``reads``) and the
    published daily table is returned.
    """
    # Marks, new rows and the republished table all read the stored rows: keep one copy.
    stored = stored.select("symbol", "date", *_PRICES).persist(StorageLevel.MEMORY_AND_DISK)
    staged = f"{run_dir}/new_rows"
    if is_committed(spark, staged):
        # A restart of the same run: the new rows were already computed and committed.
        n_new = read_published(spark, staged).count()
    else:
        added = incremental_new_rows(stored, quotes, as_of, fallback, carry_in, prune_scan=True)
        n_new = write_counted(added, staged, "new_rows")
    if n_new == 0:
        log.info("no symbol gained a row; nothing published")
        return stored
    combined = stored.unionByName(read_published(spark, staged))
    published = publish_tables(spark, combined, f"{run_dir}/published", forbidden=reads)
    stored.unpersist()
    log.info("added %d rows; published %d daily rows to %s", n_new, published.daily_rows,
             published.daily_path)
    return read_published(spark, published.daily_path)
