"""The corpus pipeline: from raw documents to token ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aurum.llm import exact_copies, mixing, near_copies, piece_encoding, quality
from aurum.llm.tables import read_corpus, stored
from aurum.llm.vocabulary import tokenizer_path


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return quality.drop_poor(docs, read_corpus(spark, tables_dir, "labels"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document for each distinct text."""
    return exact_copies.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares at least 0.8 of its five-word shingles."""
    return near_copies.drop_near_copies(docs, percent=80)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Draw all remaining tokens that the target weights of domains and languages allow, at least four fifths, none twice."""
    return mixing.draw(docs, tokenizer_path("piece_bpe_32k.model"), mixing.domain_of_source(), mixing.WEIGHTS, share=0.8, max_epochs=1, extend=True)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The piece ids of every document with the source byte after each piece."""
    return piece_encoding.encode_pieces(docs, tokenizer_path("piece_bpe_32k.model"))


STAGES = [
    ("quality", keep_good),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("piece encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each to what the one before it wrote."""
    docs = read_corpus(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), f"corpus-{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, tables_dir)
