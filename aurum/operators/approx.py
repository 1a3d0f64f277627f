"""Approximate aggregates for charts and capacity planning.

Quantiles use Spark's mergeable percentile sketch and distinct counts use
Apache DataSketches HLL sketches, both combined map-side, so a heavy symbol
or month never gathers its raw rows in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aurum.operators.quotes import distinct_quotes, in_day_range, usable

# Sketch accuracy: rank error at most 1/ACCURACY of the group size.
PERCENTILE_ACCURACY = 10_000
# log2 of HLL buckets: about 0.8% relative error, exact for small counts.
HLL_LG_K = 14


def price_quantiles(daily: DataFrame, col: str = "sar_24k") -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles per symbol and year, with the exact count."""
    vals = daily.where(F.col(col).isNotNull())
    q = F.percentile_approx(col, [0.05, 0.5, 0.95], PERCENTILE_ACCURACY)
    agg = vals.groupBy("symbol", F.year("date").alias("year")).agg(
        F.count(F.lit(1)).alias("n_values"), q.alias("q"))
    return agg.select("symbol", "year", "n_values", F.col("q")[0].alias("p05"),
                      F.col("q")[1].alias("p50"), F.col("q")[2].alias("p95"))


def monthly_median_close(quotes: DataFrame, start: dt.date, as_of: dt.date) -> DataFrame:
    """Approximate median close per symbol and month over distinct usable quotes."""
    kept = distinct_quotes(quotes, ("seq", "symbol", "ts", "close", "received_at", "batch_id"))
    q = usable(in_day_range(kept, start, as_of))
    agg = q.groupBy("symbol", F.trunc(F.to_date("ts"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_quotes"),
        F.percentile_approx("close", 0.5, PERCENTILE_ACCURACY).alias("median_close"))
    return agg


def distinct_symbols_monthly(quotes: DataFrame, start: dt.date, as_of: dt.date) -> DataFrame:
    """Estimated number of distinct symbols quoted per month."""
    q = usable(in_day_range(quotes, start, as_of))
    named = F.concat(F.lit("="), F.col("symbol"))  # the sketch ignores empty text
    est = F.hll_sketch_estimate(F.hll_sketch_agg(named, HLL_LG_K))
    return q.groupBy(F.trunc(F.to_date("ts"), "month").alias("month")).agg(est.alias("n_symbols"))


def heavy_hitter_symbols(quotes: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Symbols holding at least ``min_share`` of all quote rows, with their row counts.

    Counts are exact: one aggregation with map-side combining, whose output
    has one row per symbol. The total is a single scalar.
    """
    total = quotes.count()
    counts = quotes.groupBy("symbol").agg(F.count(F.lit(1)).alias("est_rows"))
    if total == 0:
        return counts.select("symbol", "est_rows", F.lit(None).cast("double").alias("share"))
    return counts.where(F.col("est_rows") >= F.lit(min_share * total)).select(
        "symbol", "est_rows", (F.col("est_rows") / F.lit(float(total))).alias("share"))
