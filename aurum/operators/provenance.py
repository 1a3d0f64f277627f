"""Where a daily close comes from, and which values it had before.

A published price can change when a late quote or a correction arrives. The versions of a close say what
was published when; the lineage of a price names the quote and the delivery it rests on.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aurum.functions.pricing import gram_price, karat_price
from aurum.operators.calendar import fill_forward
from aurum.operators.joins import sized_broadcast
from aurum.operators.quotes import in_day_range, last_by_order, usable

# Times are compared by how long before this moment they lie, so that the earliest is the largest.
_LATEST = dt.datetime(9999, 1, 1)


def close_versions(quotes: DataFrame) -> DataFrame:
    """Every value each daily close has had, and when it held.

    Returns ``symbol, date, version, close, valid_from, valid_to``; the value
    that still holds has no ``valid_to``. Quotes received at the same time take
    effect together, and one that leaves the close as it was starts no version.
    Quotes are reduced to one row per day and time of receipt before the
    windows, which share one shuffle by symbol and day.
    """
    received = usable(quotes).groupBy("symbol", F.to_date("ts").alias("date"), "received_at").agg(
        last_by_order(("ts", "seq"), "close").alias("last"))
    by_receipt = Window.partitionBy("symbol", "date").orderBy("received_at")
    so_far = received.withColumn("close", F.max("last").over(by_receipt)["_price"])
    before = so_far.withColumn("before", F.lag("close").over(by_receipt))
    return before.where(~F.col("close").eqNullSafe(F.col("before"))).select(
        "symbol", "date", F.row_number().over(by_receipt).cast("long").alias("version"), "close",
        F.col("received_at").alias("valid_from"), F.lead("received_at").over(by_receipt).alias("valid_to"))


def price_lineage(quotes: DataFrame, batches: DataFrame, start: dt.date, as_of: dt.date) -> DataFrame:
    """Each filled day's 24 karat price with the quote, delivery and provider behind it.

    Of several copies of the quote, the one received first counts, then the
    one from the lowest batch. The provider is NULL for a batch that
    ``batches`` does not list. One aggregation finds quote and copy together.
    """
    latest = F.lit(_LATEST.isoformat(sep=" ")).cast("timestamp_ntz")
    copy = F.struct("ts", "seq", "close", (latest - F.col("received_at")).alias("early"), (-F.col("batch_id")).alias("low"))
    days = usable(in_day_range(quotes, start, as_of)).groupBy("symbol", F.to_date("ts").alias("date")).agg(F.max(copy).alias("q"))
    source = days.select("symbol", "date", "q.ts", "q.seq", "q.close", (-F.col("q.low")).alias("batch_id"),
                         (latest - F.col("q.early")).alias("received_at"))
    providers = sized_broadcast(batches.groupBy("batch_id").agg(F.min("provider").alias("provider")))
    carried = ("seq", "ts", "close", "batch_id", "received_at", "provider")
    filled = fill_forward(source.join(providers, "batch_id", "left"), as_of, carried)
    return filled.select("symbol", "date", karat_price(gram_price("close"), 24).alias("sar_24k"), "source_date", *carried)
