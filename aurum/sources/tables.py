"""Reading the input tables.

Tables live in one folder as ``<name>.parquet``; each is read with its fixed
schema so Parquet column pruning and filter pushdown apply from the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aurum.sources import schemas
from aurum.sources.storage import path_exists


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table with its fixed schema."""
    return spark.read.schema(schemas.BY_NAME[name]).parquet(table_path(tables_dir, name))


def read_stored_history(spark: SparkSession, path: str, fmt: str = "parquet",
                        on_corrupt: str = "raise") -> DataFrame:
    """Read the stored text history with its fixed schema.

    A missing store is an empty table. A store that cannot be read raises,
    unless ``on_corrupt="empty"`` asks for an empty table instead.
    """
    empty = spark.createDataFrame([], schemas.PRICE_HISTORY)
    if not path_exists(spark, path):
        return empty
    try:
        reader = spark.read.schema(schemas.PRICE_HISTORY).format(fmt)
        if fmt == "csv":
            reader = reader.option("header", "true")
        df = reader.load(path)
        df.limit(1).collect()
        return df
    except Exception:
        if on_corrupt == "empty":
            return empty
        raise
