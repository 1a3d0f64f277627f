"""Near-duplicate documents: compressed MinHash registers propose, full shingle sets decide.

1. Each document becomes its set of word shingles, a digest of the set and a HyperMinHash: 128
   registers that keep a bucket's minimum hash as leading-zero count and mantissa bits.
2. Documents with equal sets form a class; one of each class goes on.
3. Bands of registers deal the classes into buckets. Inside a bucket, registers estimate the
   Jaccard similarity, corrected for registers that agree by chance; similar ones form families.
4. The full sets of each family's members are compared; links give the components.

Buckets and families of any size are cut into tiles, pairs of bounded parts, so that no task holds
a whole group, and a tile returns a spanning forest instead of its pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aurum.llm.components import components
from aurum.llm.tables import read_corpus, stored, unused_name
from aurum.llm.words import bounded, shingle_sets

SHINGLE_WORDS = 5
REGISTERS = 128
BAND = 4
MANTISSA_BITS = 10
EMPTY = 0xFFFF
# Pairs are compared in full when their estimate is at most this much below the threshold: so
# much that the estimate misses fewer pairs at the threshold than the bands do.
MARGIN = 0.25
TILE_ROWS = 1024
TILE_SHINGLES = 1_000_000


def registers(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """HyperMinHash registers of sorted distinct hashes, one row for each set.

    The top 7 bits of a hash choose the bucket. Of the smallest rest in a bucket, the number of
    leading zeros (6 bits) and the next 10 bits stay.
    """
    out = np.full((len(starts) - 1, REGISTERS), EMPTY, np.uint16)
    row = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    bucket = (hashes >> np.uint64(57)).astype(np.int64)
    lowest = np.ones(len(hashes), bool)
    lowest[1:] = (row[1:] != row[:-1]) | (bucket[1:] != bucket[:-1])
    rest = ((hashes[lowest] << np.uint64(7)) >> np.uint64(12)).astype(np.float64)  # 52 bits, exact
    fraction, length = np.frexp(rest)
    mantissa = ((2 * fraction - 1) * 2**MANTISSA_BITS).astype(np.int64)
    zeros = 52 - length.astype(np.int64)
    out[row[lowest], bucket[lowest]] = np.where(rest == 0, 53 << MANTISSA_BITS, (zeros << MANTISSA_BITS) | mantissa)
    return out


def estimated_jaccard(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Jaccard similarity of each set in a with each in b, without chance agreements.

    Two different minima share a register with probability c * x * y / (x + y)^2 / 2^mantissa, for
    x and y the buckets' expected hashes and c = 1 / (2 ln 2), the mean width of a register's cell.
    """
    out = np.empty((len(a), len(b)))
    for i in range(0, len(a), 64):
        x = a[i : i + 64, None, :]
        used = ((x != EMPTY) | (b != EMPTY)).sum(2)
        equal = (x == b).sum(2) - (REGISTERS - used)
        x, y = size_a[i : i + 64, None].astype(float), size_b.astype(float)
        chance = 0.7213 * x * y / np.maximum(x + y, 1) ** 2 / 2**MANTISSA_BITS
        out[i : i + 64] = (equal / np.maximum(used, 1) - chance) / (1 - chance)
    return out


def shared_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """The exact intersection size of every two sets."""
    values = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    distinct, column, count = np.unique(values, return_inverse=True, return_counts=True)
    common = np.flatnonzero(count > 1)
    renumbered = np.full(len(distinct), -1)
    renumbered[common] = np.arange(len(common))
    column = renumbered[column]
    owner, column = owner[column >= 0], column[column >= 0]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for begin in range(0, len(common), 4096):
        lo, hi = np.searchsorted(column, [begin, begin + 4096])
        has = np.zeros((len(sets), min(4096, len(common) - begin)), np.float32)
        has[owner[lo:hi], column[lo:hi] - begin] = 1
        shared += has @ has.T
    return shared.astype(np.int64)


def forest(linked: np.ndarray) -> np.ndarray:
    """For each node of a symmetric link matrix, the smallest node that it reaches."""
    label = np.arange(len(linked))
    while True:
        reached = np.minimum(label, np.where(linked, label, len(linked)).min(1))
        reached = reached[reached]
        if (reached == label).all():
            return label
        label = reached


def _tiled(rows: DataFrame, group: list[str], weight: Column, capacity: int) -> DataFrame:
    """Rows of groups with two members or more, and the tiles where each meets the others.

    A group is cut by a hash of the ids into parts of about `capacity`; every two parts meet in one
    tile. Only sums of a group are needed for this, so its rows can be spread over many tasks.
    """
    groups = (rows.groupBy(*group).agg(F.count(F.lit(1)).alias("members"), (F.sum(weight) / capacity).cast("int").alias("parts"))
              .where("members > 1").drop("members"))
    part = F.pmod(F.xxhash64("id"), F.col("parts") + 1).cast("int")
    return (rows.join(groups, group).withColumn("part", part)
            .withColumn("tiles", F.transform(F.sequence(F.lit(0), "parts"), lambda other: F.xxhash64(
                *group, F.least("part", other), F.greatest("part", other))))
            .drop("part", "parts"))


def _forests(rows: DataFrame, linked: Callable[[pa.Table], np.ndarray]) -> DataFrame:
    """Edges (a, b) that connect the linked rows of each tile."""

    def of_tile(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        ids = tile["id"].to_numpy()
        root = forest(linked(tile))
        child = root != np.arange(len(root))
        return ids[child], ids[root[child]]

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.Table] = []  # the tile that the next batch may continue
        for batch in batches:
            table = pa.Table.from_batches([batch])
            tile = table["tile"].to_numpy()
            cuts = np.flatnonzero(tile[1:] != tile[:-1]) + 1
            bounds = [0, *cuts.tolist(), len(tile)]
            found = []
            for lo, hi in zip(bounds[:-1], bounds[1:], strict=True):
                if waiting and waiting[0]["tile"][0].as_py() != tile[lo]:
                    found.append(of_tile(pa.concat_tables(waiting)))
                    waiting = []
                waiting.append(table.slice(lo, hi - lo))
            if found:
                yield pa.RecordBatch.from_arrays([np.concatenate(x) for x in zip(*found, strict=True)], ["a", "b"])
        if waiting:
            yield pa.RecordBatch.from_arrays([*map(pa.array, of_tile(pa.concat_tables(waiting)))], ["a", "b"])

    return (rows.repartition("tile").sortWithinPartitions("tile").mapInArrow(edges, "a long, b long"))


def _signatures(docs: DataFrame) -> DataFrame:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            hashes, starts = shingle_sets(batch["text"], SHINGLE_WORDS)
            sketch = registers(hashes, starts)
            digests = [hashlib.blake2b(hashes[i:j], digest_size=16).digest() for i, j in zip(starts[:-1], starts[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(np.diff(starts)), pa.array(digests, pa.binary()), pa.array([r.tobytes() for r in sketch], pa.binary())],
                ["id", "n_shingles", "set_id", "registers"])

    return docs.mapInArrow(sign, "id long, n_shingles long, set_id binary, registers binary")


def _families(classes: DataFrame, percent: int) -> DataFrame:
    """(node, component): classes whose estimated similarity connects them."""
    bands = F.transform(F.sequence(F.lit(0), F.lit(REGISTERS // BAND - 1)), lambda i: F.struct(
        i.alias("band"), F.substring("registers", i * 2 * BAND + 1, F.lit(2 * BAND)).alias("key")))
    keys = classes.select("id", F.inline(bands)).where(F.col("key") != F.lit(b"\xff" * 2 * BAND))
    met = _tiled(keys, ["band", "key"], F.lit(1), TILE_ROWS).select("id", F.explode("tiles").alias("tile"))
    least = percent / 100 - MARGIN

    def similar(tile: pa.Table) -> np.ndarray:
        rows = np.frombuffer(b"".join(tile["registers"].to_pylist()), np.uint16).reshape(-1, REGISTERS)
        sizes = tile["n_shingles"].to_numpy()
        return estimated_jaccard(rows, rows, sizes, sizes) >= least

    return components(_forests(met.join(classes.select("id", "n_shingles", "registers"), "id"), similar))


def _links(docs: DataFrame, classes: DataFrame, families: DataFrame, percent: int) -> DataFrame:
    """Edges that connect the truly similar classes of each family."""
    members = families.select(F.col("node").alias("id"), "component").join(classes.select("id", "n_shingles"), "id")
    tiles = _tiled(members, ["component"], F.col("n_shingles"), TILE_SHINGLES).select("id", "tiles")

    def with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            hashes, starts = shingle_sets(batch["text"], SHINGLE_WORDS)
            sets = [hashes[i:j].tobytes() for i, j in zip(starts[:-1], starts[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch["id"], batch["tiles"], pa.array(sets, pa.binary())], ["id", "tiles", "shingles"])

    rows = (docs.join(tiles, "id").select("id", "text", "tiles")
            .mapInArrow(with_sets, "id long, tiles array<long>, shingles binary")
            .select("id", "shingles", F.explode("tiles").alias("tile")))

    def linked(tile: pa.Table) -> np.ndarray:
        sets = [np.frombuffer(s, np.uint64) for s in tile["shingles"].to_pylist()]
        sizes = np.array([len(s) for s in sets])
        shared = shared_shingles(sets)
        return 100 * shared >= percent * (sizes[:, None] + sizes - shared)

    return _forests(rows, linked)


def near_copy_groups(docs: DataFrame, percent: int = 85, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row of docs: doc_id, n_shingles, component_id and kept.

    Documents are linked when their sets of five-word shingles have a Jaccard similarity of
    percent / 100 or more; component_id is the smallest id that links reach. A similar pair is
    missed only if none of its 32 bands agrees or its estimate is far too low: together less than
    once in 10^10 at 85 percent and once in 10^7 at 80 percent, for a pair at the threshold (once in
    10^6 for texts of eight or nine words, whose few shingles can share a band). Texts
    without words (null ones too) are linked with nothing. Rows that repeat an id count as one
    document with several texts; rows without an id are compared with none and stay.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = stored(_signatures(texts), "near-copies")
    worded = signed.where("n_shingles > 0 and id is not null")
    classes = stored(worded.groupBy("set_id").agg(F.min(F.struct("id", "n_shingles", "registers")).alias("first"))
                     .select("set_id", "first.*"), "near-copies")
    families = _families(classes, percent)
    found = components(_links(texts, classes, families, percent))
    of_class = (classes.join(found, F.col("id") == F.col("node"), "left")
                .select("set_id", F.coalesce("component", "id").alias("component_id")))
    return (signed.join(of_class, "set_id", "left")
            .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id")))
            .select(F.col("id").alias("doc_id"), "n_shingles",
                    F.when(F.col("id").isNotNull(), F.col("component_id")).alias("component_id"),
                    F.col("id").eqNullSafe(F.when(F.col("id").isNotNull(), F.col("component_id"))).alias("kept")))


def drop_near_copies(docs: DataFrame, percent: int = 85, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of docs without those that a document with a smaller id stands for."""
    name = unused_name(docs, "dropped")
    dropped = near_copy_groups(docs, percent, id_col, text_col).where("not kept").select(F.col("doc_id").alias(name)).distinct()
    return docs.join(dropped, F.col(id_col) == F.col(name), "left_anti")


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the group of near copies that it belongs to."""
    return near_copy_groups(read_corpus(spark, tables_dir, "documents"))
