"""A quality classifier on random-indexing word vectors.

1. Every word of the corpus adds its neighbours' random index vectors to its own vector. The words
   are hashed into a fixed number of rows, so the table is small however large the corpus.
2. A document is described by the mean and spread of its words' vectors and by how it repeats itself.
3. A two-layer network learns from labelled documents; a temperature calibrates its probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aurum.llm.tables import read_corpus
from aurum.llm.words import bounded, hash_words, split_words

ROWS = 1 << 14
DIMENSIONS = 32
NONZERO = 4
PARTS = 16
# Labelled documents that the network learns from, chosen by a hash of their ids.
MAX_LABELLED = 20_000
FEATURES = 2 * DIMENSIONS + 5
HIDDEN = 32
GOOD = 0.3


def index_vectors(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word's index vector is not zero, and the signs there, NONZERO for each word."""
    bits = hashes[:, None] >> (np.arange(NONZERO, dtype=np.uint64) * np.uint64(8) + np.uint64(24))
    return (bits % np.uint64(DIMENSIONS)).astype(np.int64), np.where(bits & np.uint64(128), 1, -1)


def neighbour_sums(texts: pa.Array) -> np.ndarray:
    """For each table row, the sum of the index vectors beside its words in these texts."""
    words = split_words(texts)
    hashes = hash_words(words.distinct)
    rows = (hashes % np.uint64(ROWS)).astype(np.int64)[words.codes] * DIMENSIONS
    places, signs = index_vectors(hashes)
    inside = np.ones(max(0, len(words.codes) - 1), bool)  # pairs of neighbours in one text
    ends = words.starts[1:-1]
    inside[ends[(ends > 0) & (ends < len(words.codes))] - 1] = False
    left, right = np.flatnonzero(inside), np.flatnonzero(inside) + 1
    sums = np.zeros(ROWS * DIMENSIONS)
    for i in range(NONZERO):
        for word, beside in ((left, right), (right, left)):
            other = words.codes[beside]
            sums += np.bincount(rows[word] + places[other, i], signs[other, i], minlength=len(sums))
    return sums.reshape(ROWS, DIMENSIONS)


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Vectors of unit length from all texts of docs, ROWS x DIMENSIONS.

    Tasks add up their own texts first. What they found is summed in parts of the table, in two
    rounds, so no task gathers a table from every other.
    """
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = sum((neighbour_sums(batch["text"]) for batch in bounded(batches, "text")), np.zeros((ROWS, DIMENSIONS)))
        parts = [part.astype(np.int64).tobytes() for part in np.split(sums, PARTS)]
        shard = TaskContext.get().partitionId()
        yield pa.RecordBatch.from_arrays([pa.array(range(PARTS), pa.int32()), pa.array([shard] * PARTS, pa.int32()), pa.array(parts)], ["part", "shard", "sums"])

    def add(rows: pa.Table) -> pa.Table:
        total = np.zeros(ROWS * DIMENSIONS // PARTS, np.int64)
        for sums in rows["sums"]:
            total += np.frombuffer(sums.as_buffer(), np.int64)
        return pa.table({"part": rows["part"][:1], "shard": rows["shard"][:1], "sums": pa.array([total.tobytes()])})

    schema = "part int, shard int, sums binary"
    sums = docs.select("text").mapInArrow(collect, schema)
    for group in ([F.col("part"), F.col("shard") % 64], [F.col("part")]):
        sums = sums.groupBy(*group).applyInArrow(add, schema)
    table = np.zeros((PARTS, ROWS // PARTS, DIMENSIONS))
    for row in sums.collect():  # PARTS rows, together ROWS x DIMENSIONS numbers
        table[row["part"]] = np.frombuffer(row["sums"], np.int64).reshape(-1, DIMENSIONS)
    table = table.reshape(ROWS, DIMENSIONS)
    return (table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1)).astype(np.float32)


def describe(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """One row of features for each text: mean and spread of its word vectors, then of its writing.

    The last five are the shares of capitals and of signs, the share of distinct words, the number
    of words and their length.
    """
    words = split_words(texts)
    counts = np.diff(words.starts)
    features = np.zeros((len(counts), FEATURES), np.float32)
    filled = counts > 0
    if filled.any():
        rows = (hash_words(words.distinct) % np.uint64(ROWS)).astype(np.int64)
        own = vectors[rows][words.codes]
        starts, n = words.starts[:-1][filled], counts[filled, None]
        mean = np.add.reduceat(own, starts) / n
        features[filled, :DIMENSIONS] = mean
        features[filled, DIMENSIONS : 2 * DIMENSIONS] = np.sqrt(np.maximum(np.add.reduceat(own * own, starts) / n - mean**2, 0))
        document = np.repeat(np.arange(len(counts)), counts)
        distinct = np.bincount(np.unique(document * len(words.distinct) + words.codes) // len(words.distinct), minlength=len(counts))
        features[:, -3] = distinct / np.maximum(counts, 1)
        letters = pc.fill_null(pc.utf8_length(texts), 0).to_numpy(zero_copy_only=False)
        for column, pattern in ((-5, r"\p{Lu}"), (-4, r"[^\p{L}\p{N}\s]")):
            found = pc.fill_null(pc.count_substring_regex(texts, pattern), 0).to_numpy(zero_copy_only=False)
            features[:, column] = found / np.maximum(letters, 1)
        features[:, -1] = np.minimum(letters / np.maximum(counts, 1), 50) / 10
    features[:, -2] = np.log1p(counts) / 10
    return features


class Network(NamedTuple):
    centre: np.ndarray
    scale: np.ndarray
    first: np.ndarray
    first_bias: np.ndarray
    second: np.ndarray
    second_bias: float
    temperature: float

    def logits(self, features: np.ndarray) -> np.ndarray:
        hidden = np.maximum((features - self.centre) / self.scale @ self.first + self.first_bias, 0)
        return hidden @ self.second + self.second_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(features) / self.temperature, -50, 50)))


def train(features: np.ndarray, labels: np.ndarray, epochs: int = 60, seed: int = 7) -> Network:
    """Fit the network with Adam on nine tenths of the rows and its temperature on the rest.

    Without rows of both labels every score is the share of label 1, or one half without rows.
    """
    width = features.shape[1]
    share = labels.mean() if len(labels) else 0.5
    if share in (0, 1) or len(labels) < 20:
        bias = float(np.log((share + 0.01) / (1.01 - share)))
        return Network(np.zeros(width), np.ones(width), np.zeros((width, 1)), np.zeros(1), np.zeros(1), bias, 1.0)
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(labels))
    held, used = order[: len(order) // 10], order[len(order) // 10 :]
    centre, scale = features[used].mean(0), features[used].std(0) + 1e-3
    x, y = (features - centre) / scale, labels.astype(float)
    weights = [rng.normal(0, np.sqrt(2 / width), (width, HIDDEN)), np.zeros(HIDDEN), rng.normal(0, np.sqrt(2 / HIDDEN), HIDDEN), np.zeros(1)]
    means, squares, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for _ in range(epochs):
        rng.shuffle(used)
        for at in range(0, len(used), 128):
            rows, step = used[at : at + 128], step + 1
            hidden = np.maximum(x[rows] @ weights[0] + weights[1], 0)
            error = (1 / (1 + np.exp(-np.clip(hidden @ weights[2] + weights[3], -50, 50))) - y[rows]) / len(rows)
            back = np.outer(error, weights[2]) * (hidden > 0)
            slopes = [x[rows].T @ back + 1e-4 * weights[0], back.sum(0), hidden.T @ error + 1e-4 * weights[2], error.sum(keepdims=True)]
            for w, slope, mean, square in zip(weights, slopes, means, squares, strict=True):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope**2 - square)
                w -= 0.003 * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    network = Network(centre, scale, weights[0], weights[1], weights[2], float(weights[3][0]), 1.0)
    logits = network.logits(features[held])
    temperatures = np.geomspace(0.25, 8, 41)
    loss = [np.logaddexp(0, np.where(y[held] == 1, -logits, logits) / t).mean() for t in temperatures]
    return network._replace(temperature=float(temperatures[int(np.argmin(loss))]))


class Model(NamedTuple):
    vectors: np.ndarray
    network: Network

    def score(self, texts: pa.Array) -> np.ndarray:
        return self.network.probabilities(describe(texts, self.vectors)).astype(float)


def held_out(id_col: str = "doc_id") -> Column:
    """Rows that are never learnt from: a fifth of all ids."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> Model:
    """Word vectors from every text of docs, and a network from labelled ones outside the held-out ids.

    labels has doc_id and quality (1 good, 0 poor, null unknown). At most max_labelled of them are
    used, the same ones each time.
    """
    vectors = word_vectors(docs)
    sample = (labels.where(F.col("quality").isNotNull() & ~held_out()).select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            rows = [row.tobytes() for row in describe(batch["text"], vectors)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["quality"], pa.array(rows, pa.binary())], ["doc_id", "quality", "features"])

    rows = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select(F.col("doc_id").cast("long"), F.col("quality").cast("int"), "text")
            .mapInArrow(features, "doc_id long, quality int, features binary").collect())
    rows.sort(key=lambda row: (row["doc_id"], row["quality"], row["features"]))
    known = np.frombuffer(b"".join(row["features"] for row in rows), np.float32).reshape(len(rows), FEATURES)
    return Model(vectors, train(known, np.array([row["quality"] for row in rows], int)))


def quality_scores(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, score) for every row of docs; null and empty texts are scored like any other."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(model.score(batch["text"]))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")


def drop_poor(docs: DataFrame, labels: DataFrame, least: float = GOOD) -> DataFrame:
    """The rows of docs that score at least `least`, with all their columns."""
    model = fit(docs, labels)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            yield batch.filter(pa.array(model.score(batch["text"]) >= least))

    return docs.mapInArrow(keep, docs.schema)


def quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document, from a classifier trained on the labels table."""
    docs = read_corpus(spark, tables_dir, "documents")
    scores = quality_scores(docs, fit(docs, read_corpus(spark, tables_dir, "labels")))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
