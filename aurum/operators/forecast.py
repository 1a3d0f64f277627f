"""Price forecasts from each symbol's daily history.

Metal prices move much like a random walk, so a forecast starts at the last
credible price and drifts by a small part of the trend. The trend is a
regression of ln(price) over the whole history in which a day's weight halves
every ``HALF_LIFE_DAYS``. Prices far from the usual recent level, such as
quotes with a misplaced decimal point, neither start a forecast nor bend it. A
price that has stood still for a month is carried on as it is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aurum.functions.pricing import KARATS, round_cents

HALF_LIFE_DAYS = 365.0
RECENT_DAYS = 31
# A price this many times above or below the recent median is taken for an error.
CREDIBLE_FACTOR = 1.5
# Share of the trend that goes on after the last day.
TREND_SHARE = 0.02


def fit_trend(daily: DataFrame, as_of: dt.date, col: str = "sar_24k") -> DataFrame:
    """Per symbol: last credible price (``level``) and daily drift of ln(price) up to ``as_of``."""
    prices = daily.where((F.col("date") <= F.lit(as_of)) & (F.col(col) > 0)).select(
        "symbol", "date", F.col(col).alias("price"))
    # A symbol's prices are bounded by the calendar, so all it needs is gathered in one shuffle.
    series = Window.partitionBy("symbol")
    aged = prices.withColumn("age", F.datediff(F.max("date").over(series), "date").cast("double"))
    recent = F.when(F.col("age") < RECENT_DAYS, F.col("price"))
    ratio = F.col("price") / F.col("usual")
    known = aged.withColumns({"usual": F.median(recent).over(series), "moves": F.min(recent).over(series) < F.max(recent).over(series)}).withColumns({
        "w": F.pow(F.lit(0.5), F.col("age") / HALF_LIFE_DAYS),
        "t": -F.col("age"),
        # Older prices may differ more: by a factor that doubles every ten years.
        "y": F.when(F.abs(F.ln(ratio)) < F.ln(F.lit(CREDIBLE_FACTOR)) + F.col("age") * (0.6931 / 3650), F.ln("price")),
    }).where(F.col("y").isNotNull())
    sums = known.groupBy("symbol").agg(
        F.max_by("price", "date").alias("level"), F.bool_or("moves").alias("moves"), F.count(F.lit(1)).alias("n_train"),
        *[F.sum(F.col("w") * value).alias(name) for name, value in {
            "s": F.lit(1.0), "st": F.col("t"), "sy": F.col("y"), "stt": F.col("t") * F.col("t"), "sty": F.col("t") * F.col("y"),
        }.items()])
    spread = F.col("s") * F.col("stt") - F.col("st") * F.col("st")
    slope = F.when(F.col("moves") & (spread > 1e-9), (F.col("s") * F.col("sty") - F.col("st") * F.col("sy")) / spread)
    return sums.select("symbol", "level", "n_train", (F.coalesce(slope, F.lit(0.0)) * TREND_SHARE).alias("drift"))


def price_forecast(daily: DataFrame, as_of: dt.date, horizon_days: int = 30) -> DataFrame:
    """Forecast daily karat prices for ``horizon_days`` after ``as_of``, per symbol with a positive price.

    A single price or a constant series gives a flat forecast.
    """
    days = fit_trend(daily, as_of).withColumn("horizon", F.explode(F.sequence(F.lit(1), F.lit(horizon_days))))
    g = F.col("level") * F.exp(F.col("drift") * F.col("horizon"))
    return days.select(
        "symbol", F.date_add(F.lit(as_of), F.col("horizon")).alias("date"),
        F.col("horizon").cast("int").alias("horizon"),
        *[round_cents(g * F.lit(k / 24)).alias(f"sar_{k}k") for k in KARATS],
        "n_train",
    )
