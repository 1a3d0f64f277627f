"""How far the price forecast would have missed at past dates, beside repeating the last price."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aurum.functions.pricing import PRICE_COLUMNS
from aurum.operators.forecast import price_forecast
from aurum.operators.history import load_history
from aurum.plans.backfill import price_rows
from aurum.plans.refresh import closes_up_to, marks_of, new_rows
from aurum.sources.storage import new_run_dir, write_parquet


def refreshed_history(closes: DataFrame, stored: DataFrame, as_of: dt.date, start: dt.date) -> DataFrame:
    """The daily table that a carry-in refresh would leave on ``as_of``."""
    added = new_rows(closes, marks_of(stored), as_of, start, carry_in=True)
    # All that follows is keyed by symbol and its rows are bounded by the calendar: shuffle them once.
    return stored.select("symbol", "date", *PRICE_COLUMNS).unionByName(added).repartition("symbol")


def _errors(closes: DataFrame, history: DataFrame, cut: dt.date, start: dt.date, horizon_days: int) -> DataFrame:
    until = F.lit(cut)
    known = closes.where(F.col("date") <= until)
    forecast = price_forecast(refreshed_history(known, load_history(history, cut), cut, start), cut, horizon_days)
    last = known.where(F.col("date") >= F.lit(start)).groupBy("symbol").agg(F.max("date").alias("date"), F.max_by("close", "date").alias("close"))
    actual = price_rows(closes.where((F.col("date") > until) & (F.col("date") <= F.date_add(until, horizon_days)))).where("sar_24k > 0")
    both = (actual.select("symbol", "date", F.col("sar_24k").alias("actual"))
            .join(price_rows(last).select("symbol", F.col("sar_24k").alias("last")), "symbol")
            .join(forecast.select("symbol", "date", F.col("sar_24k").alias("forecast")), ["symbol", "date"], "left"))

    def miss(price):
        return F.avg(F.abs(price - F.col("actual")) / F.col("actual"))

    return both.groupBy(until.alias("cut"), "symbol").agg(
        F.count(F.lit(1)).alias("n_days"), miss(F.col("last")).alias("last_price_error"), miss(F.coalesce("forecast", "last")).alias("forecast_error"))


def price_forecast_backtest(spark: SparkSession, quotes: DataFrame, history: DataFrame, cuts: Sequence[dt.date],
                            start: dt.date, horizon_days: int = 30) -> DataFrame:
    """Per cut and symbol: mean relative error of the forecast and of the last price over the next days.

    Every forecast sees only quotes and stored rows dated on or before its
    cut. Actual prices are those of quoted days, above zero. Symbols without a
    quote before the cut or an actual price after it have no row; where there
    is no positive price to forecast from, the last price stands for the
    forecast. Quotes are reduced to daily closes once and written, so further
    cuts never read them again.
    """
    path = f"{new_run_dir(spark, 'price_forecast_backtest')}/closes"
    write_parquet(closes_up_to(quotes, max(cuts) + dt.timedelta(days=horizon_days)), path)
    closes = spark.read.schema("symbol STRING, date DATE, close DOUBLE").parquet(path)
    return reduce(DataFrame.unionByName, [_errors(closes, history, cut, start, horizon_days) for cut in cuts])
