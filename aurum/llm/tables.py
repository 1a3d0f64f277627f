"""Reading corpus tables and cutting lineage with tables in the shared folder."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aurum.sources.storage import new_run_dir, write_parquet


def read_corpus(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write df once to a new folder that all executors share and read it back.

    Steps that read a result several times start from the written rows, so a lost executor costs
    only the step it was in.
    """
    path = new_run_dir(df.sparkSession, name)
    write_parquet(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused_name(df: DataFrame, name: str) -> str:
    """The name, with underscores before it until no column of df has it."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def set_aside(df: DataFrame) -> list[Column]:
    """All columns of df under names that no operator uses; restored() gives them their own again."""
    return [F.col(f"`{c}`").alias(f"_own_{c}") for c in df.columns]


def restored(df: DataFrame, without: Iterable[str] = ()) -> list[Column]:
    """The columns of df that set_aside() renamed, but those whose names an operator's results take."""
    taken = {name.lower() for name in without}
    return [F.col(f"`_own_{c}`").alias(c) for c in df.columns if c.lower() not in taken]


def text_or_empty(column: str = "text"):
    return F.coalesce(F.col(column), F.lit(""))
