"""Streaming jobs over arriving quotes.

Every job reads the landing folder as a stream (``quote_stream``) and is run
to the end of the available files with ``availableNow``; started again with
the same checkpoint it continues with files that arrived since.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aurum.functions.parsing import is_usable_number
from aurum.functions.pricing import PRICE_COLUMNS, PRICES_DDL
from aurum.operators.calendar import by_symbol, fill_forward
from aurum.operators.quality import detect_jumps
from aurum.operators.quotes import daily_close, distinct_quotes, quote_quarantine
from aurum.operators.rollups import monthly_average
from aurum.plans.backfill import price_rows
from aurum.sources import schemas
from aurum.streaming.changelog import column_names, compact, epoch_path, read_all, read_latest, write_epoch

# Micro-batches between snapshots of a keyed changelog.
COMPACT_EVERY = 20

_PRICES = list(PRICE_COLUMNS)
CLOSES = "symbol STRING, date DATE, close DOUBLE, last_ts TIMESTAMP_NTZ, n_quotes BIGINT"
PRICES = PRICES_DDL
JUMPS = "symbol STRING, date DATE, close DOUBLE, prev_close DOUBLE, change DOUBLE, is_jump BOOLEAN"
QUOTES = schemas.QUOTES
LATE_FLAGS = "seq BIGINT, symbol STRING, day DATE, is_late BOOLEAN, lag_days INT"
REASONED = "seq BIGINT, batch_id BIGINT, symbol STRING, ts TIMESTAMP_NTZ, reason STRING"
_LANDED = "symbol STRING, ts TIMESTAMP_NTZ, seq BIGINT, close DOUBLE, month STRING, epoch BIGINT"
_KEYS = ["symbol", "date"]
_LATEST_DAY = "symbol STRING, latest_day DATE"


def quote_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    """The landing folder as a stream of quotes, oldest files first."""
    reader = spark.readStream.schema(schemas.QUOTES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def run_available(query_writer, checkpoint: str) -> None:
    """Run a streaming query over everything that has arrived, continuing from its checkpoint."""
    query = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _upsert(spark: SparkSession, rows: DataFrame, table_dir: str, schema: str, epoch: int) -> None:
    """Write a micro-batch's rows of a table keyed by symbol and date, and compact it now and then."""
    write_epoch(rows, table_dir, epoch)
    if epoch > 0 and epoch % COMPACT_EVERY == 0:
        compact(spark, table_dir, schema, _KEYS, epoch)


def _upsert_closes(spark: SparkSession, batch: DataFrame, out_dir: str, epoch: int, compared: list[str]) -> DataFrame:
    """Land a micro-batch and bring the daily closes up to date; returns the days that changed.

    Quotes are kept by month of their own time. The days that the micro-batch
    touches are reduced again from all their quotes, with the operator of the
    batch job, so late, repeated and corrected copies count exactly as there
    and other months are not read. Days whose ``compared`` columns are as
    before are not written. A replayed micro-batch replaces what it landed.
    """
    landed_dir, closes_dir = f"{out_dir}/quotes", f"{out_dir}/daily_close"
    month, spread = F.date_format("ts", "yyyy-MM"), F.pmod(F.hash("symbol", F.to_date("ts")), F.lit(16))
    (batch.where(is_usable_number("close")).select("symbol", "ts", "seq", "close", month.alias("month"), F.lit(epoch).alias("epoch"))
     .repartition("month", spread).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("month", "epoch").parquet(landed_dir))
    landed = spark.read.schema(_LANDED).parquet(landed_dir).where(F.col("epoch") <= epoch)
    arrived = landed.where(F.col("epoch") == epoch)
    months = [row["month"] for row in arrived.select("month").distinct().collect()]  # bounded by the calendar
    days = arrived.select("symbol", F.to_date("ts").alias("date")).distinct()
    now = daily_close(landed.where(F.col("month").isin(months)).withColumn("date", F.to_date("ts")).join(days, _KEYS, "left_semi"))
    before = read_latest(spark, closes_dir, CLOSES, _KEYS, up_to_epoch=epoch - 1, only=days).select(*_KEYS, F.struct(*compared).alias("before"))
    changed = now.join(before, _KEYS, "left").where(~F.struct(*compared).eqNullSafe(F.col("before"))).select(*column_names(CLOSES))
    _upsert(spark, changed, closes_dir, CLOSES, epoch)
    return spark.read.schema(CLOSES).parquet(epoch_path(closes_dir, epoch))


def streaming_daily_close(spark: SparkSession, stream: DataFrame, out_dir: str,
                          checkpoint: str) -> DataFrame:
    """Keep each symbol's daily close current as quotes arrive; returns the current table."""
    def upsert(batch: DataFrame, epoch: int) -> None:
        _upsert_closes(spark, batch, out_dir, epoch, ["close", "last_ts", "n_quotes"])

    run_available(stream.writeStream.foreachBatch(upsert), checkpoint)
    return read_latest(spark, f"{out_dir}/daily_close", CLOSES, _KEYS)


def streaming_derived(spark: SparkSession, stream: DataFrame, out_dir: str, checkpoint: str,
                      start: dt.date, as_of: dt.date, threshold: float = 0.10,
                      outputs: tuple[str, ...] = ("daily", "monthly", "jumps")) -> dict[str, DataFrame]:
    """Keep the filled daily prices, monthly averages and jump flags current.

    A changed close re-prices its own day and the days that carry it, revises
    the months those days fall in, and re-flags its day and the next quoted
    one. Only those rows are upserted, from the closes of the touched symbols.
    """
    tables = {"daily": (f"{out_dir}/daily", PRICES), "monthly": (f"{out_dir}/monthly", PRICES), "jumps": (f"{out_dir}/jumps", JUMPS)}

    def upsert(batch: DataFrame, epoch: int) -> None:
        changed = _upsert_closes(spark, batch, out_dir, epoch, ["close"]).select(*_KEYS)
        closes = read_latest(spark, f"{out_dir}/daily_close", CLOSES, _KEYS, up_to_epoch=epoch,
                             only=changed.select("symbol").distinct()).select("symbol", "date", "close").persist()
        if "daily" in outputs or "monthly" in outputs:
            in_range = closes.where((F.col("date") >= F.lit(start)) & (F.col("date") <= F.lit(as_of)))
            filled = fill_forward(price_rows(in_range), as_of, carry=_PRICES).persist()
            revised = filled.join(changed.withColumnRenamed("date", "source_date"), ["symbol", "source_date"], "left_semi")
            if "daily" in outputs:
                _upsert(spark, revised.select(*_KEYS, *_PRICES), *tables["daily"], epoch)
            if "monthly" in outputs:
                months = revised.select("symbol", F.last_day("date").alias("date")).distinct()
                _upsert(spark, monthly_average(filled.select(*_KEYS, *_PRICES)).join(months, _KEYS, "left_semi"), *tables["monthly"], epoch)
            filled.unpersist()
        if "jumps" in outputs:
            marked = detect_jumps(closes, threshold).join(changed.withColumn("changed", F.lit(True)), _KEYS, "left")
            after_change = F.lag("changed").over(by_symbol())
            flags = marked.withColumn("after_change", after_change).where("changed OR after_change")
            _upsert(spark, flags.select(*column_names(JUMPS)), *tables["jumps"], epoch)
        closes.unpersist()

    run_available(stream.writeStream.foreachBatch(upsert), checkpoint)
    return {name: read_latest(spark, *tables[name], _KEYS) for name in outputs}


def land_first_arrivals(spark: SparkSession, batch: DataFrame, table_dir: str, epoch: int,
                        columns: Sequence[str] = schemas.QUOTE_COLUMNS) -> DataFrame:
    """Append a micro-batch's quotes that no earlier one brought to a table, and return them.

    The table itself tells which quotes were seen, also after a restart, so no
    state has to be held in memory. As ``seq`` mostly grows with arrival,
    Parquet skips the files that lie outside the micro-batch's range.
    """
    lowest, highest = batch.agg(F.min("seq"), F.max("seq")).first()
    near = F.col("seq").between(lowest, highest) | F.col("seq").isNull()
    seen = read_all(spark, table_dir, "seq BIGINT", before_epoch=epoch).where(near).select(F.col("seq").alias("_seen"))
    new = distinct_quotes(batch, columns).join(seen, F.col("seq").eqNullSafe(F.col("_seen")), "left_anti")
    write_epoch(new, table_dir, epoch)
    return spark.read.schema(QUOTES).parquet(epoch_path(table_dir, epoch)).select(*new.columns)


def streaming_quote_dedupe(spark: SparkSession, stream: DataFrame, out_dir: str,
                           checkpoint: str) -> DataFrame:
    """Pass each quote downstream once, at its first arrival; returns the deduplicated table."""
    table = f"{out_dir}/distinct_quotes"

    def emit(batch: DataFrame, epoch: int) -> None:
        land_first_arrivals(spark, batch, table, epoch)

    run_available(stream.writeStream.foreachBatch(emit), checkpoint)
    return read_all(spark, table, QUOTES)


def streaming_late_quote_flags(spark: SparkSession, stream: DataFrame, out_dir: str,
                               checkpoint: str) -> DataFrame:
    """Flag quotes that arrive after a later day of their symbol was already seen.

    Each symbol's latest seen day is kept as a small table per micro-batch;
    within a micro-batch, arrivals are ordered by (received_at, seq), and a
    symbol's arrivals are ranked only within minute buckets.
    """
    arrivals_dir, flags_dir, state_dir = f"{out_dir}/first_arrivals", f"{out_dir}/late_flags", f"{out_dir}/latest_day"

    def emit(batch: DataFrame, epoch: int) -> None:
        arrived = land_first_arrivals(spark, batch, arrivals_dir, epoch, ("seq", "symbol", "ts", "received_at"))
        new = arrived.select("seq", "symbol", "received_at", F.to_date("ts").alias("day"),
                             F.date_trunc("minute", "received_at").alias("_bucket"))
        before = read_all(spark, state_dir, _LATEST_DAY, before_epoch=epoch)
        known = before.groupBy("symbol").agg(F.max("latest_day").alias("known_day"))
        # A busy symbol's arrivals are split into minute buckets: the latest day of all
        # earlier buckets comes from a small per-bucket aggregation, and only rows inside
        # one bucket are ranked together.
        per_bucket = new.groupBy("symbol", "_bucket").agg(F.max("day").alias("_bucket_max"))
        earlier_buckets = Window.partitionBy("symbol").orderBy("_bucket").rowsBetween(
            Window.unboundedPreceding, -1)
        prior = per_bucket.select("symbol", "_bucket", F.max("_bucket_max").over(earlier_buckets).alias("_prior"))
        in_bucket = Window.partitionBy("symbol", "_bucket").orderBy("received_at", "seq").rowsBetween(
            Window.unboundedPreceding, -1)
        ranked = (new.withColumn("_earlier", F.max("day").over(in_bucket))
                  .join(prior, ["symbol", "_bucket"]).join(known, "symbol", "left"))
        latest_before = F.greatest(F.col("_earlier"), F.col("_prior"), F.col("known_day"))
        flags = ranked.select(
            "seq", "symbol", "day", F.coalesce(F.col("day") < latest_before, F.lit(False)).alias("is_late"),
            F.datediff(F.to_date("received_at"), F.col("day")).alias("lag_days"))
        write_epoch(flags, flags_dir, epoch)
        write_epoch(new.groupBy("symbol").agg(F.max("day").alias("latest_day")), state_dir, epoch)

    run_available(stream.writeStream.foreachBatch(emit), checkpoint)
    return read_all(spark, flags_dir, LATE_FLAGS)


def streaming_raw_landing(spark: SparkSession, stream: DataFrame, raw_dir: str,
                          checkpoint: str) -> DataFrame:
    """Land every arriving quote unchanged in the raw layer, partitioned by batch.

    Spark's file sink commits each micro-batch in its own log, so a replayed
    micro-batch never adds a second copy; readers see committed files only.
    """
    writer = (stream.select(*schemas.QUOTE_COLUMNS).writeStream.format("parquet")
              .partitionBy("batch_id").outputMode("append"))
    query = (writer.option("checkpointLocation", checkpoint).option("path", raw_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema(schemas.QUOTES).parquet(raw_dir).select(*schemas.QUOTE_COLUMNS)


def streaming_quote_quarantine(spark: SparkSession, stream: DataFrame, instruments: DataFrame,
                               out_dir: str, checkpoint: str, start: dt.date,
                               as_of: dt.date) -> DataFrame:
    """Route each arriving quote to the usable or quarantined table, with its reason."""
    usable_dir, quarantined_dir = f"{out_dir}/usable", f"{out_dir}/quarantined"
    checked = quote_quarantine(stream, instruments.select("symbol"), start, as_of)

    def route(batch: DataFrame, epoch: int) -> None:
        batch.persist()
        write_epoch(batch.where(F.col("reason").isNull()), usable_dir, epoch)
        write_epoch(batch.where(F.col("reason").isNotNull()), quarantined_dir, epoch)
        batch.unpersist()

    run_available(checked.writeStream.outputMode("append").foreachBatch(route), checkpoint)
    return read_all(spark, usable_dir, REASONED).unionByName(read_all(spark, quarantined_dir, REASONED))
