"""Currency rates: latest revisions, as-of daily rates and quote normalisation.

Rates are published on business days and sometimes revised. A quote on day d
uses the latest rate dated on or before d. Instead of a range join, each
currency's rates are expanded to one row per calendar day (a table bounded by
currencies x days, independent of quote volume) and joined on
(currency, day), an equi-join Spark can broadcast or shuffle as it sees fit.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aurum.functions.parsing import is_usable_number
from aurum.functions.pricing import GRAMS_PER_TROY_OUNCE
from aurum.operators.joins import sized_broadcast

# Currency every price is restated in; its rate is 1 by definition.
BASE_CURRENCY = "USD"


def currency_code(c) -> F.Column:
    """Currency codes compare trimmed and upper-cased."""
    return F.upper(F.trim(c))


def fx_latest_revision(rates: DataFrame) -> DataFrame:
    """Latest published rate per currency and rate date, with the number of versions."""
    latest = F.max(F.struct("published_at", "units_per_usd"))
    return (rates.groupBy(currency_code("currency").alias("currency"), "rate_date")
            .agg(latest.alias("l"), F.count(F.lit(1)).alias("n_versions"))
            .select("currency", "rate_date", F.col("l.units_per_usd").alias("units_per_usd"),
                    F.col("l.published_at").alias("published_at"), "n_versions"))


def _validity(latest: DataFrame) -> DataFrame:
    nxt = F.lead("rate_date").over(Window.partitionBy("currency").orderBy("rate_date"))
    return latest.select("currency", "rate_date", "units_per_usd", nxt.alias("next_date"))


def fx_asof_rates(rates: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Every currency and calendar day from ``start`` through ``end`` with its carried rate.

    Days before a currency's first rate have NULL rate and rate date.
    """
    spans = _validity(fx_latest_revision(rates))
    lo = F.greatest(F.col("rate_date"), F.lit(start))
    hi = F.least(F.coalesce(F.date_sub("next_date", 1), F.lit(end)), F.lit(end))
    covered = spans.where(lo <= hi).select(
        "currency", "units_per_usd", "rate_date", F.explode(F.sequence(lo, hi)).alias("date"))
    firsts = spans.groupBy("currency").agg(F.min("rate_date").alias("first"))
    lead_in_end = F.least(F.date_sub("first", 1), F.lit(end))
    lead_in = firsts.where(F.lit(start) <= lead_in_end).select(
        "currency", F.lit(None).cast("double").alias("units_per_usd"),
        F.lit(None).cast("date").alias("rate_date"),
        F.explode(F.sequence(F.lit(start), lead_in_end)).alias("date"))
    return covered.unionByName(lead_in).select("currency", "date", "units_per_usd", "rate_date")


def daily_rate_lookup(rates: DataFrame) -> tuple[DataFrame, dt.date | None]:
    """Per-day rate table and its horizon, for as-of lookups by equi-join.

    Returns ``currency, day, units_per_usd, rate_date`` for every day from a
    currency's first rate through the horizon (the last rate date of any
    currency), and the horizon itself; a day after the horizon looks up the
    horizon's row. The horizon is one scalar, fetched with a tiny aggregation.
    """
    spans = _validity(fx_latest_revision(rates))
    horizon = spans.agg(F.max("rate_date")).first()[0]
    if horizon is None:
        return spans.select("currency", F.col("rate_date").alias("day"), "units_per_usd",
                            "rate_date"), None
    hi = F.coalesce(F.date_sub("next_date", 1), F.lit(horizon))
    lookup = spans.select("currency", "units_per_usd", "rate_date",
                          F.explode(F.sequence("rate_date", hi)).alias("day"))
    return lookup, horizon


def normalized_quotes(quotes: DataFrame, instruments: DataFrame, units: DataFrame,
                      rates: DataFrame) -> DataFrame:
    """Each quote restated as USD per troy ounce of fine metal.

    usd_per_ozt = close / r / (grams / 31.1034768) / fineness, with r the
    quote currency's as-of rate (1 for USD). NULL when the close is NULL or
    NaN, the symbol, unit or rate is unknown, or the fineness is NULL or 0.
    Adds ``rate_date`` (NULL for USD) and ``usd_per_ozt`` to the quote columns.
    """
    lookup, horizon = daily_rate_lookup(rates)
    inst = sized_broadcast(instruments.select(
        "symbol", currency_code("quote_currency").alias("currency"), "quote_unit", "fineness"))
    unit = sized_broadcast(units.select(F.col("unit").alias("quote_unit"), "grams"))
    day = F.to_date("ts")
    if horizon is not None:
        day = F.least(day, F.lit(horizon))
    q = (quotes.join(inst, "symbol", "left").join(unit, "quote_unit", "left")
         .withColumn("day", day))
    rated = q.join(sized_broadcast(lookup), ["currency", "day"], "left")
    is_base = F.col("currency") == F.lit(BASE_CURRENCY)
    rate = F.when(is_base, F.lit(1.0)).otherwise(F.col("units_per_usd"))
    ok = (is_usable_number("close") & F.col("grams").isNotNull() & rate.isNotNull()
          & F.col("fineness").isNotNull() & (F.col("fineness") != 0))
    value = F.try_divide(F.try_divide(F.try_divide(F.col("close"), rate),
                                      F.col("grams") / F.lit(GRAMS_PER_TROY_OUNCE)),
                         F.col("fineness"))
    return rated.select(
        *quotes.columns,
        F.when(is_base, F.lit(None).cast("date")).otherwise(F.col("rate_date")).alias("rate_date"),
        F.when(ok, value).alias("usd_per_ozt"),
    )


def fx_gap_report(rates: DataFrame) -> DataFrame:
    """Weekdays strictly between a currency's first and last rate date with no rate."""
    days = rates.select(currency_code("currency").alias("currency"), "rate_date").distinct()
    nxt = F.lead("rate_date").over(Window.partitionBy("currency").orderBy("rate_date"))
    spans = days.select("currency", "rate_date", nxt.alias("nxt")).where(
        F.datediff("nxt", "rate_date") > 1)
    holes = spans.select("currency", "rate_date",
                         F.explode(F.sequence(F.date_add("rate_date", 1), F.date_sub("nxt", 1))).alias("date"))
    return holes.where(F.weekday("date") < 5).select(
        "currency", "date", F.datediff("date", "rate_date").alias("days_since_rate"))
