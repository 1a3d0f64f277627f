"""Daily closes that cannot be right: not positive, or far from both of their neighbours.

A wrong close would be carried over the following days and bend every average. A misplaced decimal
point makes a spike: a close more than twice, or less than half, of both the close before and the
close after it. Real moves stay, because prices do not return to where they were the next day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aurum.operators.quotes import last_by_order, usable

SPIKE_FACTOR = 2.0


def checked_closes(quotes: DataFrame, price: str = "close", factor: float = SPIKE_FACTOR) -> DataFrame:
    """``symbol, date, close, reason``: every daily close, with the reason why it must not be used.

    A day's close is its last positive quote. When a later quote of the day is
    not positive, that one is listed too, as ``not_positive``. A close is a
    ``spike`` when it is more than ``factor`` times, or less than one
    ``factor``-th of, both neighbouring closes; a symbol's first and last
    close are none. The reason of usable closes is NULL. One aggregation and
    one window over the quoted days find both.
    """
    positive = F.when(F.col(price) > 0, F.struct("ts", "seq", F.col(price).alias("_price")))
    days = usable(quotes, price).groupBy("symbol", F.to_date("ts").alias("date")).agg(
        F.max(positive)["_price"].alias("good"), last_by_order(("ts", "seq"), price)["_price"].alias("last"))
    both = F.array(F.struct(F.lit(True).alias("good"), F.col("good").alias("close")),
                   F.struct(F.lit(False).alias("good"), F.when(F.col("last") <= 0, F.col("last")).alias("close")))
    closes = days.select("symbol", "date", F.explode(both).alias("c")).select("symbol", "date", "c.*").where("close IS NOT NULL")
    neighbours = Window.partitionBy("symbol", "good").orderBy("date")
    before, after = F.lag("close").over(neighbours), F.lead("close").over(neighbours)
    high, low = F.col("close") > factor * F.greatest("before", "after"), F.col("close") * factor < F.least("before", "after")
    known = F.col("before").isNotNull() & F.col("after").isNotNull()
    return closes.withColumns({"before": before, "after": after}).select(
        "symbol", "date", "close", F.when(~F.col("good"), "not_positive").when(known & (high | low), "spike").alias("reason"))
