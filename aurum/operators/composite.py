"""One price per metal from all its listings, so that no single feed can bend it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aurum.functions.pricing import gram_price, karat_columns
from aurum.operators.calendar import fill_forward
from aurum.operators.joins import sized_broadcast


def composite_prices(closes: DataFrame, instruments: DataFrame, as_of: dt.date) -> DataFrame:
    """Daily karat prices per commodity: the median over the symbols with a close that day.

    ``closes`` has ``symbol, date, close`` in USD per troy ounce of fine metal.
    Commodities are compared trimmed and in lower case. Days without a close
    carry the latest price and have ``n_symbols`` 0.
    """
    metals = sized_broadcast(instruments.select("symbol", F.lower(F.trim("commodity")).alias("commodity")))
    daily = (closes.join(metals, "symbol").groupBy(F.col("commodity").alias("symbol"), "date")
             .agg(F.median("close").alias("close"), F.count(F.lit(1)).alias("n")))
    quoted = F.col("date") == F.col("source_date")
    return fill_forward(daily, as_of, ("close", "n")).select(
        F.col("symbol").alias("commodity"), "date", *karat_columns(gram_price("close")),
        F.when(quoted, F.col("n")).otherwise(F.lit(0)).cast("long").alias("n_symbols"))
