"""Tables written one micro-batch at a time, idempotently.

A changelog table is a folder of ``epoch=N`` subfolders. Micro-batch N
writes its rows to its own subfolder with overwrite, so a replay of N after a
failure leaves exactly one copy. Upserts are rows of a keyed table: the
current value of a key is its row from the highest epoch.

Keyed tables are compacted now and then into ``_snapshot/upto=N`` (the
current row of every key after epoch N); a read takes the newest committed
snapshot plus the epochs after it, which partition pruning skips to, so the
cost of a read does not grow with the number of micro-batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from aurum.sources.storage import is_committed, list_children, path_exists


def epoch_path(table_dir: str, epoch: int) -> str:
    return f"{table_dir.rstrip('/')}/epoch={epoch:012d}"


def write_epoch(df: DataFrame, table_dir: str, epoch: int) -> None:
    """Write one micro-batch's rows; a replay of the same epoch replaces them."""
    df.write.mode("overwrite").parquet(epoch_path(table_dir, epoch))


def column_names(ddl: str) -> list[str]:
    """Column names of a flat DDL schema string."""
    return [part.strip().split()[0] for part in ddl.split(",")]


def read_all(spark: SparkSession, table_dir: str, schema: str,
             before_epoch: int | None = None) -> DataFrame:
    """Every row of an append-only changelog table (optionally of epochs before one)."""
    if not path_exists(spark, table_dir):
        return spark.createDataFrame([], schema)
    df = spark.read.schema(f"{schema}, epoch BIGINT").parquet(table_dir)
    if before_epoch is not None:
        df = df.where(F.col("epoch") < before_epoch)
    return df.select(*column_names(schema))


def _snapshot_dir(table_dir: str) -> str:
    return f"{table_dir.rstrip('/')}/_snapshot"


def latest_snapshot(spark: SparkSession, table_dir: str, up_to_epoch: int | None = None) -> int | None:
    """Epoch of the newest committed snapshot at or before ``up_to_epoch``."""
    snaps = []
    for name in list_children(spark, _snapshot_dir(table_dir)):
        if name.startswith("upto=") and name[5:].isdigit():
            e = int(name[5:])
            if (up_to_epoch is None or e <= up_to_epoch) and is_committed(
                    spark, f"{_snapshot_dir(table_dir)}/{name}"):
                snaps.append(e)
    return max(snaps) if snaps else None


def read_latest(spark: SparkSession, table_dir: str, schema: str, keys: Sequence[str],
                up_to_epoch: int | None = None, only: DataFrame | None = None) -> DataFrame:
    """The current row of each key of an upsert changelog: the one from the highest epoch.

    ``only`` restricts the read, before any aggregation, to rows matching it
    on its columns (for example the symbols a micro-batch touched).
    """
    if not path_exists(spark, table_dir):
        return spark.createDataFrame([], schema)
    names = column_names(schema)
    df = spark.read.schema(f"{schema}, epoch BIGINT").parquet(table_dir)
    if up_to_epoch is not None:
        df = df.where(F.col("epoch") <= up_to_epoch)
    snap = latest_snapshot(spark, table_dir, up_to_epoch)
    if snap is not None:
        base = spark.read.schema(schema).parquet(f"{_snapshot_dir(table_dir)}/upto={snap:012d}")
        df = df.where(F.col("epoch") > snap).unionByName(base.withColumn("epoch", F.lit(snap).cast("long")))
    if only is not None:
        df = df.join(only, only.columns, "left_semi")
    values = [c for c in names if c not in keys]
    latest = F.max_by(F.struct(*values), "epoch")
    return df.groupBy(*keys).agg(latest.alias("_v")).select(
        *keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def compact(spark: SparkSession, table_dir: str, schema: str, keys: Sequence[str], epoch: int) -> None:
    """Write the current row of every key after ``epoch`` as a snapshot (idempotent)."""
    current = read_latest(spark, table_dir, schema, keys, up_to_epoch=epoch)
    current.write.mode("overwrite").parquet(f"{_snapshot_dir(table_dir)}/upto={epoch:012d}")
