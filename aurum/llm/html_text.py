"""Main text of web pages, by wrappers learnt from all pages of the same host."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aurum.llm.tables import read_corpus, stored
from aurum.llm.words import bounded
from aurum.llm.wrappers import article_text, dump, host_pattern, load, merge, page_wrapper
from aurum.operators.joins import sized_broadcast

MAX_HOSTS = 10_000


def _with_host(pages: DataFrame) -> DataFrame:
    return pages.withColumn("host", F.coalesce(F.lower(F.regexp_extract("url", host_pattern(), 1)), F.lit("")))


def host_wrappers(pages: DataFrame) -> DataFrame:
    """(host, wrapper) from every page of pages (url, html).

    Each task merges its own pages first, so a host with most of the pages has one small wrapper
    from each task; these are merged in two rounds.
    """
    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        found: dict[str, list] = {}

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(found, pa.string()), pa.array([shard] * len(found), pa.int32()), pa.array(map(dump, found.values()), pa.string())],
                ["host", "shard", "wrapper"])

        for batch in bounded(batches, "html"):
            for host, page in zip(batch["host"].to_pylist(), batch["html"], strict=True):
                own = page_wrapper(page.as_py() or "")
                found[host] = merge(found[host], own) if host in found else own
            if len(found) > MAX_HOSTS:
                yield rows()
                found.clear()
        yield rows()

    def join(rows: pa.Table) -> pa.Table:
        merged = reduce(merge, map(load, rows["wrapper"].to_pylist()))
        return pa.table({"host": rows["host"][:1], "shard": rows["shard"][:1], "wrapper": pa.array([dump(merged)])})

    schema = "host string, shard int, wrapper string"
    wrappers = _with_host(pages.where("html is not null")).select("host", "html").mapInArrow(learn, schema)
    for group in ([F.col("host"), F.col("shard") % 64], [F.col("host")]):
        wrappers = wrappers.groupBy(*group).applyInArrow(join, schema)
    return wrappers.select("host", "wrapper")


@lru_cache(maxsize=1000)
def _loaded(wrapper: str) -> list:
    return load(wrapper)


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of pages; a page without html has an empty text."""
    wrappers = stored(host_wrappers(pages), "wrappers")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "html"):
            texts = [article_text(page, _loaded(wrapper)) if page else "" for page, wrapper in zip(batch["html"].to_pylist(), batch["wrapper"].to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    joined = _with_host(pages.select(F.col("page_id").cast("long"), "url", "html")).join(sized_broadcast(wrappers), "host", "left")
    return (joined.select("page_id", "url", "html", "wrapper").mapInArrow(extract, "page_id long, url string, text string")
            .withColumn("n_chars", F.length("text").cast("long")))


def html_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(read_corpus(spark, tables_dir, "pages"))
