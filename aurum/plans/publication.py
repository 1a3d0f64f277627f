"""Publications: daily, monthly and yearly tables that change together for their readers.

A place is a folder of numbered publications. Each is written in full before its marker, so a reader
who takes the newest marked one never sees a new daily table beside old averages. The refresh
continues from the daily table published last, and a stopped run leaves only an unmarked publication
that nobody reads.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aurum.functions.pricing import PRICE_COLUMNS, PRICES_DDL
from aurum.plans.backfill import DEFAULT_START, Published, publish_tables, read_all_tables, read_published
from aurum.plans.refresh import incremental_new_rows
from aurum.sources.storage import (committed_versions, new_run_dir, next_version_path, version_path, write_counted,
                                   write_marker, write_parquet)

MARKER = "_PUBLISHED"
log = logging.getLogger(__name__)


def publish(spark: SparkSession, daily: DataFrame, place: str, fmt: str = "parquet", reads: Sequence[str] = (),
            beside: Mapping[str, DataFrame] | None = None) -> Published:
    """Publish ``daily`` and its averages as the newest publication at ``place``.

    ``reads`` lists folders that this run reads and must not write to;
    ``beside`` names further tables to publish with the three.
    """
    target = next_version_path(spark, place)
    published = publish_tables(spark, daily, target, reads, fmt)
    for name, table in (beside or {}).items():
        write_parquet(table, f"{target}/{name}")
    write_marker(spark, f"{target}/{MARKER}")
    log.info("published %s daily rows: %s", published.daily_rows, published.paths)
    return published


def last_published(spark: SparkSession, place: str) -> Published | None:
    """Where the three tables of the newest complete publication lie; None before the first."""
    versions = committed_versions(spark, place, MARKER)
    return Published.under(version_path(place, versions[-1])) if versions else None


def read_last_published(spark: SparkSession, place: str) -> DataFrame:
    """All rows last published at ``place`` with their ``table_name``; none before the first publication."""
    published = last_published(spark, place)
    return read_all_tables(spark, published) if published else spark.createDataFrame([], f"table_name STRING, {PRICES_DDL}")


def refresh(spark: SparkSession, quotes: DataFrame, as_of: dt.date, place: str, history: DataFrame | None = None,
            start: dt.date = DEFAULT_START, carry_in: bool = False, fmt: str = "parquet", reads: Sequence[str] = ()) -> Published | None:
    """Extend the tables last published at ``place`` through ``as_of`` and publish them anew.

    Before the first publication the run continues from ``history``, typed
    daily rows. Returns where the newest tables lie. When no symbol gains a row, nothing is published.
    """
    last = last_published(spark, place)
    if last:
        stored = read_published(spark, last.daily_path)
    else:
        stored = history if history is not None else spark.createDataFrame([], PRICES_DDL)
    staged = f"{new_run_dir(spark, 'refresh')}/new_rows"
    if write_counted(incremental_new_rows(stored, quotes, as_of, start, carry_in, prune_scan=True), staged) == 0:
        log.info("no symbol gained a row; nothing published")
        return last
    return publish(spark, stored.unionByName(read_published(spark, staged)), place, fmt, reads)


def published_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Every ``table_name, symbol, date`` on which two publications differ, with both runs' prices.

    Both sides come from :func:`read_all_tables`. ``status`` is ``added``,
    ``removed`` or ``changed``; a missing price equals only a missing price.
    """
    keys = ["table_name", "symbol", "date"]
    sides = [side.select(*keys, F.struct(*PRICE_COLUMNS).alias(name)) for side, name in ((old, "old"), (new, "new"))]
    status = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
              .when(~F.col("old").eqNullSafe(F.col("new")), "changed"))
    return (sides[0].join(sides[1], keys, "full").withColumn("status", status).where("status IS NOT NULL")
            .select(*keys, "status", *[F.col(f"{side}.{c}").alias(f"{side}_{c}") for side in ("old", "new") for c in PRICE_COLUMNS]))
