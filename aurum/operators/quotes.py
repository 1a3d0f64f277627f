"""Operators on raw quotes: usability, scans, deduplication and daily closes.

Raw quotes may repeat, arrive late, be redelivered by a retried batch or sit
many to a day. Everything downstream starts from one close per symbol and
calendar day, taken from the day's last usable quote in a total order, so the
result never depends on arrival order or partitioning.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aurum.functions.parsing import is_usable_number
from aurum.operators.joins import sized_broadcast
from aurum.sources.schemas import QUOTE_COLUMNS

# Default order of quotes within a day; the close itself breaks remaining ties.
QUOTE_ORDER = ("ts", "seq")


def ts_literal(day: dt.date) -> Column:
    """Midnight of ``day`` as a TIMESTAMP_NTZ literal, so filters push down to Parquet."""
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def usable(quotes: DataFrame, price: str = "close") -> DataFrame:
    """Quotes whose price is neither NULL nor NaN."""
    return quotes.where(is_usable_number(price))


def in_day_range(quotes: DataFrame, start: dt.date, end: dt.date, ts: str = "ts") -> DataFrame:
    """Quotes whose calendar day of ``ts`` lies from ``start`` through ``end``."""
    end_exclusive = end + dt.timedelta(days=1)
    return quotes.where((F.col(ts) >= ts_literal(start)) & (F.col(ts) < ts_literal(end_exclusive)))


def known_before(quotes: DataFrame, moment: dt.datetime) -> DataFrame:
    """The quotes as a run before ``moment`` saw them: those received earlier."""
    return quotes.where(F.col("received_at") < F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz"))


def scan_quotes(quotes: DataFrame, symbols: Sequence[str], start: dt.date,
                end_exclusive: dt.date) -> DataFrame:
    """Raw quotes of the given symbols over the half-open range [start, end_exclusive).

    Repeats, NULL and NaN closes are kept; both predicates reach the Parquet scan.
    """
    return quotes.where(
        F.col("symbol").isin(list(symbols))
        & (F.col("ts") >= ts_literal(start))
        & (F.col("ts") < ts_literal(end_exclusive))
    )


def last_by_order(order_cols: Sequence[str], price: str) -> Column:
    """Aggregate: the row that sorts last by ``order_cols`` then price, as a struct."""
    return F.max(F.struct(*[F.col(c) for c in order_cols], F.col(price).alias("_price")))


def daily_last_close(quotes: DataFrame, order_cols: Sequence[str] = QUOTE_ORDER,
                     price: str = "close", ts: str = "ts") -> DataFrame:
    """One close per symbol and calendar day: the last usable quote's.

    Returns ``symbol, date, close``. Map-side partial aggregation reduces an
    intraday series to one row per day before the shuffle, so a heavy symbol
    costs no more than a light one after the first stage.
    """
    last = last_by_order(order_cols, price)
    return (
        usable(quotes, price)
        .groupBy("symbol", F.to_date(ts).alias("date"))
        .agg(last.alias("_last"))
        .select("symbol", "date", F.col("_last._price").alias("close"))
    )


def daily_close(quotes: DataFrame, order_cols: Sequence[str] = QUOTE_ORDER,
                price: str = "close", ts: str = "ts", quote_id: str = "seq") -> DataFrame:
    """One close per symbol and calendar day of every usable quote, with its time and count.

    ``close`` is the last usable quote's by ``order_cols`` then the price
    (largest wins at each step), ``last_ts`` its time, and ``n_quotes`` the
    number of distinct ``quote_id`` values that day. Repeated rows are
    collapsed in a first aggregation keyed by the quote id, which also spreads
    a heavy symbol's day over many tasks.
    """
    last = last_by_order(order_cols, price)
    per_quote = (
        usable(quotes, price)
        .groupBy("symbol", F.to_date(ts).alias("date"), F.col(quote_id).alias("_qid"))
        .agg(last.alias("_last"))
    )
    return (
        per_quote.groupBy("symbol", "date")
        .agg(F.max("_last").alias("_last"), F.count(F.lit(1)).alias("n_quotes"))
        .select(
            "symbol",
            "date",
            F.col("_last._price").alias("close"),
            F.col(f"_last.{ts}").alias("last_ts"),
            "n_quotes",
        )
    )


def distinct_quotes(quotes: DataFrame, columns: Sequence[str] = QUOTE_COLUMNS) -> DataFrame:
    """One row per distinct ``seq``: the copy received first, then from the lowest batch.

    Only ``columns`` travel through the shuffle, so a caller that needs a few
    columns of the kept copy does not move whole rows.
    """
    keep = [c for c in columns if c not in ("seq", "received_at", "batch_id")]
    first = F.min(F.struct("received_at", "batch_id", *keep))
    out = [c for c in QUOTE_COLUMNS if c in columns or c == "seq"]
    return (
        quotes.groupBy("seq")
        .agg(first.alias("_first"))
        .select("seq", *[F.col(f"_first.{c}").alias(c) for c in out if c != "seq"])
        .select(*out)
    )


def series_start(quotes: DataFrame, start: dt.date, as_of: dt.date) -> DataFrame:
    """Where each symbol's daily series begins and its last quoted day, within [start, as_of]."""
    days = usable(in_day_range(quotes, start, as_of)).select("symbol", F.to_date("ts").alias("d"))
    return days.groupBy("symbol").agg(
        F.min("d").alias("series_start"), F.max("d").alias("last_quote_day")
    )


def wide_close_unpivot(bars: DataFrame, field: str = "close") -> DataFrame:
    """Long rows of (request_id, symbol, date, close) from one struct field per ticker.

    The ticker is the struct field name in upper case; NULL values and NULL
    structs give no rows.
    """
    tickers = [f.name for f in bars.schema[field].dataType.fields]
    pairs = F.array(*[
        F.struct(F.lit(t.upper()).alias("symbol"), F.col(f"{field}.{t}").alias("close"))
        for t in tickers
    ])
    return (
        bars.where(F.col(field).isNotNull())
        .select("request_id", F.to_date("bar_date").alias("date"), F.explode(pairs).alias("p"))
        .where(F.col("p.close").isNotNull())
        .select("request_id", F.col("p.symbol").alias("symbol"), "date", F.col("p.close").alias("close"))
    )


def select_close(frame: DataFrame, field: str = "close", date_col: str = "date",
                 symbol: str | None = None) -> DataFrame:
    """``symbol, date, close`` from a provider frame, flat or with one struct field per ticker.

    A flat frame has a numeric ``field`` and needs ``symbol`` (its ticker);
    a wide frame's ``field`` is a struct and is unpivoted to one row per
    ticker. Dates are taken as calendar days.
    """
    if field not in frame.columns:
        raise ValueError(f"frame has no {field} column")
    if isinstance(frame.schema[field].dataType, StructType):
        tickers = [f.name for f in frame.schema[field].dataType.fields]
        pairs = F.array(*[F.struct(F.lit(t.upper()).alias("symbol"), F.col(f"{field}.{t}").alias("close"))
                          for t in tickers])
        return (frame.select(F.to_date(date_col).alias("date"), F.explode(pairs).alias("p"))
                .select(F.col("p.symbol").alias("symbol"), "date", F.col("p.close").alias("close")))
    if symbol is None:
        raise ValueError("a flat frame needs the symbol it belongs to")
    return frame.select(F.lit(symbol).alias("symbol"), F.to_date(date_col).alias("date"),
                        F.col(field).cast("double").alias("close"))


def quote_quarantine(quotes: DataFrame, known_symbols: DataFrame, start: dt.date,
                     as_of: dt.date) -> DataFrame:
    """Every quote with the first reason the daily job cannot use it, or NULL when usable.

    Reasons, in order: ``no_close``, ``out_of_range``, ``unknown_symbol``,
    ``not_positive``. ``known_symbols`` has one column ``symbol``.
    """
    known = sized_broadcast(known_symbols.select("symbol").distinct().withColumn("_known", F.lit(True)))
    day = F.to_date("ts")
    reason = (
        F.when(~is_usable_number("close"), F.lit("no_close"))
        .when((day < F.lit(start)) | (day > F.lit(as_of)), F.lit("out_of_range"))
        .when(F.col("_known").isNull(), F.lit("unknown_symbol"))
        .when(F.col("close") <= 0, F.lit("not_positive"))
    )
    return (
        quotes.select("seq", "batch_id", "symbol", "ts", "close")
        .join(known, "symbol", "left")
        .select("seq", "batch_id", "symbol", "ts", reason.alias("reason"))
    )
