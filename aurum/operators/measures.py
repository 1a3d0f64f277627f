"""Dashboard measures over the published tables.

Currency toggle, karat comparison, tax scenarios, prices at any purity grade,
year-over-year growth, headline figures and trend views. Products with a
small parameter table (tax scenarios, purity grades) are generated from the
checked-small table's values inside one projection, so no join is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aurum.functions.pricing import (KARATS, PRICE_COLUMNS, SAR_PER_USD, exact_mean_cents,
                                     exact_mean_cents_over, round_cents)

_PRICES = list(PRICE_COLUMNS)


def currency_view(daily: DataFrame, fx_rate: float = SAR_PER_USD) -> DataFrame:
    """Two rows per daily row: SAR prices as stored, and USD prices per gram."""
    sar = F.struct(F.lit("SAR").alias("currency"),
                   *[F.col(c).alias(f"price_{c[4:]}") for c in _PRICES])
    usd = F.struct(F.lit("USD").alias("currency"),
                   *[round_cents(F.col(c) / F.lit(fx_rate)).alias(f"price_{c[4:]}") for c in _PRICES])
    out = daily.select("symbol", "date", F.explode(F.array(sar, usd)).alias("v"))
    return out.select("symbol", "date", "v.*")


def karat_comparison(daily: DataFrame) -> DataFrame:
    """One row per daily row and karat: the price and its gap to the 24 karat price."""
    per_karat = F.array(*[
        F.struct(F.lit(k).alias("karat"), F.col(f"sar_{k}k").alias("price")) for k in KARATS])
    out = daily.select("symbol", "date", "sar_24k", F.explode(per_karat).alias("v"))
    return out.select("symbol", "date", F.col("v.karat").alias("karat"), F.col("v.price").alias("price"),
                      round_cents(F.col("sar_24k") - F.col("v.price")).alias("gap_to_24k"))


def tax_scenarios(daily: DataFrame, rates: DataFrame) -> DataFrame:
    """Every daily row priced under each named tax scenario: price x (1 + rate)."""
    out = daily.select("symbol", "date", *_PRICES).crossJoin(
        rates.select("scenario", (F.lit(1.0) + F.col("rate")).alias("factor")))
    return out.select("symbol", "date", "scenario",
                      *[round_cents(F.col(c) * F.col("factor")).alias(c) for c in _PRICES])


def purity_grade_prices(gram_daily: DataFrame, grades: DataFrame) -> DataFrame:
    """Price per gram at every purity grade from the unrounded pure price ``g``.

    ``gram_daily`` has ``symbol, date, g``; each grade's price is
    g x (karats / 24) rounded to cents, as the fixed karat columns are.
    """
    return gram_daily.crossJoin(grades.select("grade", "karats")).select(
        "symbol", "date", "grade", round_cents(F.col("g") * (F.col("karats") / F.lit(24))).alias("price"))


def yoy_growth(yearly: DataFrame, col: str = "sar_24k") -> DataFrame:
    """Change of each year's average from the previous calendar year, and its growth rank."""
    w = Window.partitionBy("symbol").orderBy("year")
    years = yearly.select("symbol", F.year("date").alias("year"), F.col(col).alias("value"))
    prev = F.when(F.lag("year").over(w) == F.col("year") - 1, F.lag("value").over(w))
    with_prev = years.select("symbol", "year", "value", prev.alias("prev_value"))
    change = F.col("value") - F.col("prev_value")
    pct = F.when(F.col("prev_value") != 0, change / F.col("prev_value") * F.lit(100.0))
    growth = with_prev.select("*", change.alias("change"), pct.alias("pct_change"))
    rank = F.rank().over(Window.partitionBy("symbol").orderBy(F.col("pct_change").desc_nulls_last()))
    return growth.select("symbol", "year", "value", "prev_value", "change", "pct_change",
                         F.when(F.col("pct_change").isNotNull(), rank).cast("int").alias("growth_rank"))


def price_kpis(daily: DataFrame, col: str = "sar_24k") -> DataFrame:
    """Per symbol: first, latest, lowest, highest and mean price, day count and total growth."""
    vals = daily.where(F.col(col).isNotNull())
    agg = vals.groupBy("symbol").agg(
        F.min_by(col, "date").alias("first_price"), F.max_by(col, "date").alias("latest_price"),
        F.min(col).alias("min_price"), F.max(col).alias("max_price"),
        exact_mean_cents(col).alias("mean_price"), F.count(F.lit(1)).alias("n_days"))
    growth = F.when(F.col("first_price") != 0, round_cents(
        (F.col("latest_price") - F.col("first_price")) / F.col("first_price") * F.lit(100.0)))
    return agg.select("*", growth.alias("growth_pct"))


def trend_view(daily: DataFrame, col: str = "sar_24k") -> DataFrame:
    """Each day's price beside its month and year averages and its year-to-date mean.

    The month and year averages are the same exact means the monthly and
    yearly tables hold, computed here as window aggregates over the daily
    rows; all three windows share one partitioning by (symbol, year) and one
    sort. Daily rows often leave the fill in a few tasks, sized for the closes
    they came from, so they are dealt out anew before they are sorted, and
    sorted before the terms of the sums make them wider.
    """
    year, month = F.year("date"), F.month("date")
    base = (daily.select("symbol", "date", year.alias("year"), month.alias("month"), col)
            .repartition("symbol", "year").sortWithinPartitions("symbol", "year", "month", "date"))
    in_month = Window.partitionBy("symbol", "year", "month")
    in_year = Window.partitionBy("symbol", "year")
    to_date = in_year.orderBy("month", "date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = base.select("*", exact_mean_cents_over(col, to_date).alias("ytd_avg"))
    return running.select(
        "symbol", "date", "year", "month", F.col(col).alias(col),
        exact_mean_cents_over(col, in_month).alias("month_avg"),
        exact_mean_cents_over(col, in_year).alias("year_avg"),
        "ytd_avg",
    )
