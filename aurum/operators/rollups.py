"""Monthly and yearly averages of a daily price table, and published row counts.

Each period's price is the exact mean of the column's non-null daily values,
rounded to cents half to even. Every period from a symbol's first to its last
daily row appears, empty ones with NULL prices. Empty periods are generated
from the gaps between consecutive aggregated periods (a window over at most a
few hundred rows per symbol) rather than by joining onto a period spine.

Means are kept as partial sums (whole micro-units and counts) until the end,
so yearly means can be summed exactly from monthly partials: publishing both
tables reads the daily rows once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aurum.functions.pricing import MEAN_PARTS, PRICE_COLUMNS, mean_cents_from, mean_parts

_UNITS = {"month": "1 MONTH", "year": "1 YEAR"}


def period_label(period_start, period: str):
    """The label of a period: a month's last day, or 31 December."""
    if period == "month":
        return F.last_day(period_start)
    return F.make_date(F.year(period_start), F.lit(12), F.lit(31))


def partial_column(c: str, part: str) -> str:
    """Name of one partial sum column of price column ``c``."""
    return f"_{part}_{c}"


def partial_sums(cols: Sequence[str] = PRICE_COLUMNS, weight: Column | None = None) -> list[Column]:
    """Aggregates: the partial sums of every column, each value counted ``weight`` times."""
    return [F.sum(value).alias(partial_column(c, part)) for c in cols for part, value in mean_parts(c, weight).items()]


def period_partials(daily: DataFrame, period: str, cols: Sequence[str] = PRICE_COLUMNS) -> DataFrame:
    """Per symbol and period start ``p``: the partial sums each exact mean needs."""
    return daily.groupBy("symbol", F.trunc("date", period).alias("p")).agg(*partial_sums(cols))


def coarser_partials(partials: DataFrame, period: str, cols: Sequence[str] = PRICE_COLUMNS) -> DataFrame:
    """Re-aggregate partials to a coarser ``period`` (months to years); exact for the sums."""
    aggs = [F.sum(partial_column(c, part)).alias(partial_column(c, part)) for c in cols for part in MEAN_PARTS]
    return partials.groupBy("symbol", F.trunc("p", period).alias("p")).agg(*aggs)


def averages_from_partials(partials: DataFrame, period: str,
                           cols: Sequence[str] = PRICE_COLUMNS) -> DataFrame:
    """Rounded means per period, with every empty period between a symbol's first and last."""
    cols = list(cols)
    unit = _UNITS[period]
    means = partials.select("symbol", "p", *[
        mean_cents_from(*[F.col(partial_column(c, part)) for part in MEAN_PARTS]).alias(c)
        for c in cols])
    nxt = F.lead("p").over(Window.partitionBy("symbol").orderBy("p"))
    spans = means.select("symbol", "p", *cols,
                         F.coalesce(nxt - F.expr(f"INTERVAL {unit}"), F.col("p")).alias("_last"))
    spread = spans.select(
        "symbol", "p", *cols,
        F.explode(F.sequence(F.col("p"), F.col("_last"), F.expr(f"INTERVAL {unit}"))).alias("q"))
    same = F.col("q") == F.col("p")
    return spread.select(
        "symbol",
        period_label(F.col("q"), period).alias("date"),
        *[F.when(same, F.col(c)).alias(c) for c in cols],
    )


def period_average(daily: DataFrame, period: str, cols: Sequence[str] = PRICE_COLUMNS) -> DataFrame:
    """Exact mean per symbol and calendar ``period`` ('month' or 'year'), empty periods included."""
    return averages_from_partials(period_partials(daily, period, cols), period, cols)


def monthly_average(daily: DataFrame, cols: Sequence[str] = PRICE_COLUMNS) -> DataFrame:
    """Mean per calendar month, labelled with the month's last day."""
    return period_average(daily, "month", cols)


def yearly_average(daily: DataFrame, cols: Sequence[str] = PRICE_COLUMNS) -> DataFrame:
    """Mean per calendar year from the daily rows, labelled 31 December."""
    return period_average(daily, "year", cols)


def monthly_and_yearly(daily: DataFrame, cols: Sequence[str] = PRICE_COLUMNS) -> tuple[DataFrame, DataFrame]:
    """Both rollups from one pass over the daily rows: years are summed from monthly partials.

    The yearly result is computed from the monthly partial sums, which gives
    exactly the means of the daily rows.
    """
    months = period_partials(daily, "month", cols)
    return (averages_from_partials(months, "month", cols),
            averages_from_partials(coarser_partials(months, "year", cols), "year", cols))


def published_row_counts(daily: DataFrame, monthly: DataFrame, yearly: DataFrame) -> DataFrame:
    """Rows per symbol of each published table, plus one total row per table (symbol NULL)."""
    tagged = (
        daily.select(F.lit("daily").alias("table_name"), "symbol")
        .unionByName(monthly.select(F.lit("monthly").alias("table_name"), "symbol"))
        .unionByName(yearly.select(F.lit("yearly").alias("table_name"), "symbol"))
    )
    counts = tagged.groupBy("table_name", "symbol").agg(F.count(F.lit(1)).alias("n_rows"))
    totals = counts.groupBy("table_name").agg(F.sum("n_rows").cast("long").alias("n_rows")).select(
        "table_name", F.lit(None).cast("string").alias("symbol"), "n_rows")
    return counts.unionByName(totals)
