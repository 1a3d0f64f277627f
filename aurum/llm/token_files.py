"""Tokenized corpora as files of packed token ids, in document order."""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from aurum.llm.packed_ids import pack, unpack
from aurum.llm.tables import read_corpus
from aurum.llm.vocabulary import tokenizer_path
from aurum.sources.storage import new_run_dir

END_ID = 2
GROUP_IDS = 1 << 18
MAX_WORDS = 400_000

CHUNK_SCHEMA = "shard int, chunk int, doc_ids array<long>, counts array<long>, ids binary"


# Latin letters that no normalisation joins with a neighbour, and signs that never start a suffix.
LETTERS = "".join(map(chr, [*range(65, 91), *range(97, 123), *range(0xC0, 0xD7), *range(0xD8, 0xF7), *range(0xF8, 0x100)]))
LETTERS_THEN_SIGNS = re.compile(rf"([{LETTERS}]+)([!-&(-/:-@\[-`{{-~]*)")


class WordIds(dict):
    """Maps a word (UTF-8) to its token ids as uint32 bytes, each word encoded once.

    For tokenizers that never join text across ASCII white space and give it no tokens itself.
    Where a tokenizer keeps letters together and apart from signs, as is tried out at the start,
    words of Latin letters go straight to its model, in the letters that it turns them into.
    """

    def __init__(self, tokenizer: Tokenizer, max_words: int = MAX_WORDS):
        self.tokenizer, self.model, self.max_words = tokenizer, tokenizer.model, max_words
        self.letters = {ord(c): "".join(self.split(c)) for c in LETTERS}
        whole = LETTERS.translate(self.letters)
        self.direct = self.split(LETTERS) == [whole] and all(
            self.split(f"{LETTERS}{sign}")[0] == whole for sign in map(chr, range(33, 127)) if LETTERS_THEN_SIGNS.fullmatch(f"a{sign}") and not sign.isalpha())

    def split(self, text: str) -> list[str]:
        normalized = self.tokenizer.normalizer.normalize_str(text) if self.tokenizer.normalizer else text
        splitter = self.tokenizer.pre_tokenizer
        return [part for part, _ in splitter.pre_tokenize_str(normalized)] if splitter else [normalized]

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= self.max_words:
            self.clear()
        text = word.decode()
        plain = self.direct and LETTERS_THEN_SIGNS.fullmatch(text)
        if plain:
            tokens = self.model.tokenize(plain[1].translate(self.letters))
            ids = array("I", [token.id for token in tokens]).tobytes()
            if plain[2]:
                ids += self[plain[2].encode()]
        else:
            ids = array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        self[word] = ids
        return ids


@lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    return WordIds(Tokenizer.from_file(path))


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Encode docs (doc_id, text) and write their ids to a new folder in ascending doc_id order.

    Every document ends with end_id; a null text is an empty one. Each file row holds whole
    documents with together about GROUP_IDS ids, packed. Null doc_ids come first, rows with the
    same doc_id in the order of their texts.
    """
    end = np.array([end_id], np.uint32).tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, shard, chunk = word_ids(tokenizer), TaskContext.get().partitionId(), 0
        doc_ids: list[int] = []
        ids: list[bytes] = []

        def row() -> pa.RecordBatch:
            counts = [len(x) // 4 for x in ids]
            packed = pack(np.frombuffer(b"".join(ids), np.uint32))
            return pa.RecordBatch.from_pylist(
                [{"shard": shard, "chunk": chunk, "doc_ids": doc_ids, "counts": counts, "ids": packed}],
                schema=pa.schema([("shard", pa.int32()), ("chunk", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("counts", pa.list_(pa.int64())), ("ids", pa.binary())]))

        waiting = 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                own = b"".join(map(words.__getitem__, (text.as_py() or "").encode().split())) + end
                doc_ids.append(doc_id)
                ids.append(own)
                waiting += len(own) // 4
                if waiting >= GROUP_IDS:
                    yield row()
                    doc_ids, ids, waiting, chunk = [], [], 0, chunk + 1
        if ids:
            yield row()

    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(encode, CHUNK_SCHEMA).write.option("compression", "none").parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, tokens): each document's ids as little-endian uint32, and how many ids precede it."""
    chunks = spark.read.schema(CHUNK_SCHEMA).parquet(path)
    sizes = chunks.select("shard", "chunk", F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b).alias("n"))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    shards = (sizes.groupBy("shard").agg(F.sum("n").alias("n"))  # one row for each file
              .select("shard", F.coalesce(F.sum("n").over(before.orderBy("shard")), F.lit(0)).alias("first")))
    starts = (sizes.withColumn("inner", F.coalesce(F.sum("n").over(before.partitionBy("shard").orderBy("chunk")), F.lit(0)))
              .join(shards, "shard").select("shard", "chunk", (F.col("first") + F.col("inner")).alias("start")))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                counts = batch["counts"][i].values.to_numpy()
                ends = np.cumsum(counts)
                data = unpack(batch["ids"][i].as_py()).tobytes()
                tokens = [data[4 * (end - n) : 4 * end] for n, end in zip(counts, ends, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_ids"][i].values, pa.array(batch["start"][i].as_py() + ends - counts), pa.array(counts), pa.array(tokens, pa.binary())],
                    ["doc_id", "start", "n_tokens", "tokens"])

    return chunks.join(starts, ["shard", "chunk"]).mapInArrow(decode, "doc_id long, start long, n_tokens long, tokens binary")


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document's token ids to packed files, read them back and report their place and checksum."""
    path = new_run_dir(spark, "token-files")
    write_token_files(read_corpus(spark, tables_dir, "documents"), path, tokenizer_path("word_bpe_49k.json"))
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))
