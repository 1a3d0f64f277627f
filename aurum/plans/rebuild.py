"""Raw and clean layers: land quotes by batch, rebuild the clean table, merge it back.

The raw layer keeps every delivered row unchanged, partitioned by
``batch_id``. Landing a batch again replaces only that batch's partition
(dynamic partition overwrite), so a retried or restarted landing never
duplicates rows. The clean layer is rebuilt from the whole raw layer, letting
the latest delivered batch win for each symbol and day, and written as a new
version of a versioned table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aurum.functions.pricing import PRICE_COLUMNS
from aurum.operators.calendar import fill_forward
from aurum.operators.quotes import in_day_range, usable
from aurum.plans.backfill import DEFAULT_START, price_rows
from aurum.sources import schemas

_PRICES = list(PRICE_COLUMNS)


def land_raw(quotes: DataFrame, raw_dir: str) -> None:
    """Write quotes into the raw layer, replacing only the batches present in ``quotes``.

    Bloom filters let a scan for a few symbols skip row groups too varied for a dictionary.
    """
    (quotes.select(*schemas.QUOTE_COLUMNS).write.mode("overwrite")
     .option("parquet.bloom.filter.enabled#symbol", "true")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(raw_dir))


def read_raw(spark: SparkSession, raw_dir: str) -> DataFrame:
    return spark.read.schema(schemas.QUOTES).parquet(raw_dir).select(*schemas.QUOTE_COLUMNS)


def latest_batch_closes(quotes: DataFrame, batches: DataFrame, start: dt.date,
                        as_of: dt.date) -> DataFrame:
    """One close per symbol and day from the latest succeeded batch that delivered one.

    Quotes are first reduced to one row per symbol, day and batch, so the
    join with the batch table moves days, not raw rows, and a batch holding
    a large share of all rows cannot overload one task.
    """
    per_batch = (
        usable(in_day_range(quotes, start, as_of))
        .groupBy("symbol", F.to_date("ts").alias("date"), "batch_id")
        .agg(F.max(F.struct("ts", "seq", "close")).alias("last"))
    )
    done = batches.where(F.col("status") == "succeeded").select("batch_id", "finished_at")
    ranked = per_batch.join(done, "batch_id").groupBy("symbol", "date").agg(
        F.max(F.struct("finished_at", "batch_id", "last")).alias("win"))
    return ranked.select("symbol", "date", F.col("win.last.close").alias("close"))


def rebuild_clean(quotes: DataFrame, batches: DataFrame, start: dt.date = DEFAULT_START,
                  as_of: dt.date = dt.date(2026, 1, 31)) -> DataFrame:
    """The daily table rebuilt from the raw layer, latest delivered batch first."""
    closes = latest_batch_closes(quotes, batches, start, as_of)
    return price_rows(fill_forward(closes, as_of))


def _same_prices(a: str, b: str):
    same = F.lit(True)
    for c in _PRICES:
        same = same & F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}"))
    return same


def daily_upsert(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Merge rebuilt rows into stored rows, one row per key found in either, with the action.

    Actions: ``inserted`` (rebuild only), ``kept`` (stored only),
    ``unchanged`` (equal prices, NULL equal only to NULL) and ``updated``.
    """
    s = stored.select("symbol", "date", F.struct(*_PRICES).alias("s"))
    r = rebuilt.select("symbol", "date", F.struct(*_PRICES).alias("r"))
    both = s.join(r, ["symbol", "date"], "full")
    action = (
        F.when(F.col("s").isNull(), F.lit("inserted"))
        .when(F.col("r").isNull(), F.lit("kept"))
        .when(_same_prices("s", "r"), F.lit("unchanged"))
        .otherwise(F.lit("updated"))
    )
    pick = F.when(F.col("r").isNotNull(), F.col("r")).otherwise(F.col("s"))
    return both.select("symbol", "date", pick.alias("p"), action.alias("action")).select(
        "symbol", "date", *[F.col(f"p.{c}").alias(c) for c in _PRICES], "action")


def history_rebuild_diff(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Every symbol and day where the stored table and a fresh rebuild disagree."""
    s = stored.select("symbol", "date", F.struct(*_PRICES).alias("s"))
    r = rebuilt.select("symbol", "date", F.struct(*_PRICES).alias("r"))
    both = s.join(r, ["symbol", "date"], "full")
    status = (
        F.when(F.col("r").isNull(), F.lit("only_stored"))
        .when(F.col("s").isNull(), F.lit("only_rebuilt"))
        .when(~_same_prices("s", "r"), F.lit("different"))
    )
    return both.select(
        "symbol", "date", status.alias("status"),
        F.col("s.sar_24k").alias("stored_24k"), F.col("r.sar_24k").alias("rebuilt_24k"),
    ).where(F.col("status").isNotNull())
