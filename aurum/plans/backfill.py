"""Full backfill: from raw quotes to the published daily, monthly and yearly tables.

Plan: scan (date range pushed to Parquet) -> one close per symbol and day
(partial aggregation before the shuffle) -> ``lead`` window by symbol ->
generate the carried days -> convert and round -> write. Monthly and yearly
averages are rolled up from the written daily table, which cuts the lineage
and lets the three outputs share one computation of the daily rows; the
daily table is aggregated once into monthly partial sums, from which the
years are summed exactly.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aurum.functions.pricing import (GRAMS_PER_TROY_OUNCE, KARATS, PRICE_COLUMNS, SAR_PER_USD,
                                     PRICES_DDL, gram_price, karat_columns)
from aurum.operators.calendar import by_symbol, fill_forward, interpolate_closes, quoted_closes
from aurum.operators.rollups import averages_from_partials, coarser_partials, partial_sums, period_partials
from aurum.sources.storage import write_counted, write_parquet

# First day requested when a symbol has no stored history.
DEFAULT_START = dt.date(2000, 1, 1)


def price_rows(closes: DataFrame, close: str = "close", fx_rate: float = SAR_PER_USD,
               grams_per_unit: float = GRAMS_PER_TROY_OUNCE, karats=KARATS) -> DataFrame:
    """``symbol, date`` and the karat prices of a USD-per-troy-ounce ``close``."""
    g = gram_price(F.col(close), fx_rate, grams_per_unit)
    return closes.select("symbol", "date", *karat_columns(g, karats))


def build_daily(quotes: DataFrame, start: dt.date, end: dt.date,
                order_cols: Sequence[str] = ("ts", "seq"), price: str = "close") -> DataFrame:
    """The filled daily SAR-per-gram table of every symbol from ``start`` through ``end``.

    Each series starts at its first quoted day on or after ``start``; each day
    takes the close of the latest quoted day on or before it. No quotes give
    an empty table.
    """
    closes = quoted_closes(quotes, start, end, order_cols, price)
    return price_rows(fill_forward(closes, end))


def karat_prices(closes: DataFrame) -> DataFrame:
    """Karat prices of each quoted daily close, without filling days."""
    return price_rows(closes)


def interpolated_daily(quotes: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Like ``build_daily`` but gaps are interpolated linearly before conversion."""
    return price_rows(interpolate_closes(quoted_closes(quotes, start, end), end))


def carried_segments(closes: DataFrame, end: dt.date) -> DataFrame:
    """Karat prices of each close with the days that carry it: ``symbol, date``, the prices and ``until``.

    A segment runs to the day before the symbol's next close, or to ``end``.
    """
    nxt = F.lead("date").over(by_symbol())
    return price_rows(closes).select("symbol", "date", *PRICE_COLUMNS, F.coalesce(F.date_sub(nxt, 1), F.lit(end)).alias("until"))


def rollups_from_closes(closes: DataFrame, end: dt.date) -> tuple[DataFrame, DataFrame]:
    """Monthly and yearly averages of the filled daily table, without generating its days.

    Every day of a carried segment (a quoted day up to the day before the
    next) has the same prices, so a segment adds ``days x price`` to each
    month it overlaps. The partial sums are the integer micro-unit sums the
    exact means use, so the result equals rolling up the daily table, while
    only one row per segment and month is ever produced.
    """
    months = carried_segments(closes, end).select(
        "symbol", "date", "until", *PRICE_COLUMNS,
        F.explode(F.sequence(F.trunc("date", "month"), F.trunc("until", "month"),
                             F.expr("INTERVAL 1 MONTH"))).alias("p"))
    days = (F.datediff(F.least(F.col("until"), F.last_day("p")), F.greatest(F.col("date"), F.col("p")))
            + F.lit(1)).cast("long")
    partials = months.groupBy("symbol", "p").agg(*partial_sums(weight=days))
    return (averages_from_partials(partials, "month"),
            averages_from_partials(coarser_partials(partials, "year"), "year"))


@dataclass
class Published:
    """Where the three tables of one publication were written, and the daily row count."""

    daily_path: str
    monthly_path: str
    yearly_path: str
    daily_rows: int | None = None

    @classmethod
    def under(cls, folder: str, daily_rows: int | None = None) -> Published:
        return cls(*[f"{folder.rstrip('/')}/{name}" for name in ("daily", "monthly", "yearly")], daily_rows)

    @property
    def paths(self) -> dict[str, str]:
        """The folder of each table by its name; with CSV, a table's is the same with ``_csv`` at its end."""
        return {"daily": self.daily_path, "monthly": self.monthly_path, "yearly": self.yearly_path}


def publish_tables(spark: SparkSession, daily: DataFrame, out_dir: str,
                   forbidden: Sequence[str] = (), fmt: str = "parquet") -> Published:
    """Write the daily table, then its monthly and yearly averages, to ``out_dir``.

    The daily rows are counted while they are written. ``forbidden`` lists
    paths being read by the same job, which are never written over. With
    ``fmt="csv"`` the three tables are also written as CSV with a header,
    beside the Parquet ones, for BI tools. Rows
    built by :func:`build_daily` leave the fill already grouped by symbol and
    in date order, so they are written without another sort.
    """
    out_dir = out_dir.rstrip("/")
    for path in forbidden:
        if path and (out_dir == path.rstrip("/") or out_dir.startswith(path.rstrip("/") + "/")):
            raise ValueError(f"refusing to publish over {path}, which this job reads")
    if fmt not in ("parquet", "csv"):
        raise ValueError(f"unsupported format {fmt}")
    daily_path, monthly_path, yearly_path = Published.under(out_dir).paths.values()
    n = write_counted(daily.select("symbol", "date", *PRICE_COLUMNS), daily_path, "daily_rows")
    written = read_published(spark, daily_path)
    months = period_partials(written, "month").persist()
    write_parquet(averages_from_partials(months, "month"), monthly_path)
    write_parquet(averages_from_partials(coarser_partials(months, "year"), "year"), yearly_path)
    months.unpersist()
    if fmt == "csv":
        for path in (daily_path, monthly_path, yearly_path):
            read_published(spark, path).write.mode("overwrite").option("header", "true").csv(f"{path}_csv")
    return Published.under(out_dir, n)


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """A published daily, monthly or yearly table, read with its fixed schema."""
    return spark.read.schema(PRICES_DDL).parquet(path)


def read_all_tables(spark: SparkSession, published: Published) -> DataFrame:
    """The rows of all three published tables, with the ``table_name`` of each in front."""
    tables = [read_published(spark, path).select(F.lit(name).alias("table_name"), "*") for name, path in published.paths.items()]
    return reduce(DataFrame.unionByName, tables)
