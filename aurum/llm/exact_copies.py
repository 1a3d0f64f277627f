"""Exact deduplication of texts that stays even when one text makes up much of the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aurum.llm.tables import read_corpus, restored, set_aside, text_or_empty

# Every text with more copies than rows / MAX_FREQUENT is found by the sketch.
MAX_FREQUENT = 1024
TRACKED = 8192


def frequent_texts(digests: DataFrame, max_frequent: int = MAX_FREQUENT, tracked: int = TRACKED) -> DataFrame:
    """The most frequent digests with their verified size and winner; at most max_frequent rows.

    Spark's frequent-items sketch keeps a bounded number of counters that it lowers together when
    they run out, as Misra and Gries do. Its candidates are then counted exactly.
    """
    sketch = digests.agg(F.expr(f"approx_top_k(text_sha256, {max_frequent}, {tracked})").alias("top"))
    candidates = sketch.select(F.explode("top.item").alias("text_sha256"))
    return (digests.join(F.broadcast(candidates), "text_sha256")
            .groupBy("text_sha256")
            .agg(F.max("_id").alias("_winner"), F.count(F.lit(1)).alias("_size"))
            .where("_size > 1"))


RESULTS = ["text_sha256", "keep_id", "group_size", "kept"]


def split_copies(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, DataFrame]:
    """Rows whose group was settled by a shuffle and copies dropped before it, with docs' own columns set aside.

    Copies of frequent texts are recognised while scanning, against a broadcast of at most
    MAX_FREQUENT winners. What is left of a group after that is a small share of all rows, so the
    window that settles the remaining digests has no hot key.
    """
    hashed = docs.select(*set_aside(docs), F.col(id_col).alias("_id"), F.sha2(text_or_empty(text_col), 256).alias("text_sha256"))
    winners = frequent_texts(hashed.select("text_sha256", "_id"))
    judged = hashed.join(F.broadcast(winners), "text_sha256", "left")
    loses = F.col("_size").isNotNull() & ~F.col("_id").eqNullSafe(F.col("_winner"))
    columns = [*[f"`_own_{c}`" for c in docs.columns], "text_sha256"]

    early = judged.where(loses).select(
        *columns, F.col("_winner").alias("keep_id"), F.col("_size").alias("group_size"), F.lit(False).alias("kept"))
    group = Window.partitionBy("text_sha256")
    newest_first = group.orderBy(F.col("_id").desc_nulls_last())
    settled = judged.where(~loses).select(
        *columns,
        F.max("_id").over(group).alias("keep_id"),
        F.coalesce("_size", F.count(F.lit(1)).over(group)).alias("group_size"),
        (F.row_number().over(newest_first) == 1).alias("kept"))
    return settled, early


def mark_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """docs with text_sha256, keep_id, group_size and kept; columns of docs with these names give way.

    Texts are equal when their UTF-8 bytes are (SHA-256 stands for them); null counts as empty. The
    row with the largest id stays, one of them if rows repeat an id, and null ids lose to all others.
    """
    settled, early = split_copies(docs, id_col, text_col)
    return settled.unionByName(early).select(*restored(docs, RESULTS), *RESULTS)


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of docs for each distinct text, with all its columns."""
    return split_copies(docs, id_col, text_col)[0].where("kept").select(*restored(docs))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document: the copy that stays in its place, the group's size and the text's digest."""
    docs = read_corpus(spark, tables_dir, "documents").select("doc_id", "text")
    return mark_exact_copies(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
