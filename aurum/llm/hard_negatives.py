"""Hard negatives: for an anchor and a row of its class, rows of other classes that score almost as high.

A score is an inner product q.x = |q| |x| cos(q, x). Vectors are put into buckets by decreasing
length. A score of at least s needs a cosine of at least s / (|q| longest) in a bucket, so a search
ends at the first bucket too short for that. In the others the cosine bounds every coordinate of the
unit vectors. Each bucket has a sorted list for every coordinate; those of the anchor's largest
coordinates, the focus, are cut to the feasible values, and only vectors in all of the cuts are
scored. The scores found so far raise s for the buckets that follow.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aurum.llm.nearest import best_places
from aurum.llm.tables import stored

SCALE = 256
POSITIVES, NEGATIVES = 5, 3
# Percent of a positive's score that its negatives must have, at least and at most.
LEAST, MOST = 50, 95
BUCKET_ROWS = 2048
FOCUS = 4
# The most vector components that a task holds.
GROUP_VALUES = 1 << 22
WHOLE = (-(2**63), 2**63 - 1)


def as_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Lists as rows of a matrix; short ones end with zeros, which adds nothing to a product."""
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy()
    return out


class LengthBuckets:
    """Vectors by decreasing length, in buckets with sorted lists of their unit vectors' coordinates."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        lengths = np.linalg.norm(vectors.astype(float), axis=1)
        order = np.argsort(-lengths, kind="stable")
        self.ids, self.labels, self.vectors, lengths = ids[order], labels[order], vectors[order], lengths[order]
        self.floats = self.vectors.astype(float)
        # Products with smaller vectors are exact as floating-point numbers.
        self.exact_below = 2**53 / max(1.0, float(np.abs(self.floats).max(initial=0)) * vectors.shape[1])
        self.buckets = []
        for begin in range(0, len(ids), BUCKET_ROWS):
            part = slice(begin, begin + BUCKET_ROWS)
            units = (self.floats[part] / np.maximum(lengths[part, None], 1)).T
            places = units.argsort(1)
            self.buckets.append((part, lengths[begin], places, np.take_along_axis(units, places, 1)))

    def _feasible(self, unit: np.ndarray, cosine: float, part: slice, places: np.ndarray, values: np.ndarray) -> slice | np.ndarray:
        """Where the vectors of a bucket are that may have at least this cosine with `unit`."""
        focus = np.argsort(-np.abs(unit))[:FOCUS]
        own, angle = np.arccos(np.clip(unit[focus], -1, 1)), np.arccos(np.clip(cosine, -1, 1))
        lows, highs = np.cos(np.minimum(own + angle, np.pi)) - 1e-9, np.cos(np.maximum(own - angle, 0)) + 1e-9
        cuts = [places[f][np.searchsorted(values[f], low) : np.searchsorted(values[f], high, "right")]
                for f, low, high in zip(focus, lows, highs, strict=True)]
        cuts.sort(key=len)
        if not cuts or 2 * len(cuts[0]) > places.shape[1]:  # scoring them all is faster than picking most of them
            return part
        chosen = cuts[0]
        for cut in cuts[1:]:
            inside = np.zeros(places.shape[1], bool)
            inside[cut] = True
            chosen = chosen[inside[chosen]]
        return part.start + chosen

    def search(self, own_id: int, label: int, vector: np.ndarray, same: bool, ranges: list[tuple[int, int]], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """(ids, scores) of the k best other vectors with a score in each range, ties to smaller ids.

        Only vectors of the same label count, or only those of other labels.
        """
        size = float(np.linalg.norm(vector.astype(float)))
        exact = float(np.abs(vector).max(initial=0)) < self.exact_below
        vectors, query = (self.floats, vector.astype(float)) if exact else (self.vectors, vector)
        found = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in ranges]
        floors = [low for low, _ in ranges]
        for part, longest, places, values in self.buckets:
            least, reach = min(floors), size * longest
            if least > reach * (1 + 1e-9):
                break
            at = self._feasible(vector / max(size, 1), least / reach, part, places, values) if reach else part
            scores = (vectors[at] @ query).astype(np.int64)
            fits = ((self.labels[at] == label) == same) & (self.ids[at] != own_id) & (scores >= least)
            ids, scores = self.ids[at][fits], scores[fits]
            for i, (_, high) in enumerate(ranges):
                inside = (scores >= floors[i]) & (scores <= high)
                if inside.any():
                    both = np.concatenate([found[i][0], ids[inside]]), np.concatenate([found[i][1], scores[inside]])
                    best = best_places(both[1], both[0], k)
                    found[i] = both[0][best], both[1][best]
                    if len(best) == k:
                        floors[i] = int(found[i][1][-1])
        return found


def _search(vectors: DataFrame, anchors: DataFrame, width: int, groups: int, same: bool, k: int,
            ranges: Callable[[list], list[tuple[int, int]]]) -> DataFrame:
    """(anchor_id, key, vec_id, score, rank): the k best for each anchor and each of its keys.

    The vectors are dealt into groups by a hash of their ids. A task holds one group and reads all
    anchors past it as a stream, so neither a common label or vector nor the number of anchors
    matters to its memory.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, group, index = [], None, None
        for batch in batches:
            marks = batch["group"].to_numpy() * 2 + pa.compute.is_valid(batch["keys"]).to_numpy(zero_copy_only=False)
            cuts = [0, *(np.flatnonzero(np.diff(marks)) + 1).tolist(), batch.num_rows]
            for begin, end in zip(cuts[:-1], cuts[1:], strict=True):
                if begin == end:
                    continue
                rows, mark = batch.slice(begin, end - begin), marks[begin]
                ids, labels, whole = rows["id"].to_numpy(), rows["label"].to_numpy(), as_matrix(rows["vector"], width)
                if mark // 2 != group:
                    held, group, index = [], mark // 2, None
                if mark % 2 == 0:
                    held.append((ids, labels, whole))
                    continue
                if not held:
                    continue
                index = index or LengthBuckets(*(np.concatenate(c) for c in zip(*held, strict=True)))
                out = []
                for own_id, label, vector, keys in zip(ids, labels, whole, rows["keys"].to_pylist(), strict=True):
                    for key, (found, scores) in zip(keys, index.search(own_id, label, vector, same, ranges(keys), k), strict=True):
                        out.append((np.full(len(found), own_id), np.full(len(found), key["id"]), np.full(len(found), key["score"]), found, scores))
                yield pa.RecordBatch.from_arrays([np.concatenate(c) for c in zip(*out, strict=True)], ["anchor_id", "key", "key_score", "vec_id", "score"])

    dealt = vectors.select(F.pmod(F.xxhash64("id"), F.lit(groups)).alias("group"), "*")
    asked = anchors.select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))).alias("group"), "*")
    found = (dealt.unionByName(asked, allowMissingColumns=True).repartition(groups, "group")
             .sortWithinPartitions("group", F.col("keys").isNotNull())
             .mapInArrow(search, "anchor_id long, key long, key_score long, vec_id long, score long"))
    best_first = Window.partitionBy("anchor_id", "key").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)


def hard_negatives(rows: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                   positives: int = POSITIVES, negatives: int = NEGATIVES, least: int = LEAST, most: int = MOST) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    An anchor's positives are the other rows of its label with the highest scores. For each of them,
    the best rows of other labels with `least` to `most` percent of its score are returned, ranked
    from 1. Scores are inner products of components floor(256 * x); equal ones go to the smaller id.
    is_anchor is a condition on the column `id`.

    Rows take no part if they have no id, label or vector or a null or non-finite component. Of
    vectors of different lengths the common components count. Of rows that repeat an id, the one with
    the smallest label and vector counts. Other columns are ignored.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * SCALE))
    usable = rows.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & finite)
    vectors = stored(usable.select(F.col(id_col).cast("long").alias("id"), F.struct(F.col(label_col).cast("long").alias("label"), whole.alias("vector")).alias("row"))
                     .groupBy("id").agg(F.min("row").alias("row")).select("id", "row.label", "row.vector"), "hard-negatives")
    size = vectors.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.max(F.size("vector")), F.lit(0)).alias("width")).first()
    width = max(size.width, 1)
    groups = max(rows.sparkSession.sparkContext.defaultParallelism, -(-size.rows * width // GROUP_VALUES))

    anchors = vectors.where(is_anchor)
    everything = F.array(F.struct(F.lit(0).cast("long").alias("id"), F.lit(0).cast("long").alias("score")))
    best = stored(_search(vectors, anchors.withColumn("keys", everything), width, groups, True, positives, lambda keys: [WHOLE]), "hard-negatives")

    # A positive with a negative score has no range: half of it is more than most of it.
    keys = best.where("score >= 0").groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct(F.col("vec_id").alias("id"), "score")).alias("keys"))
    found = _search(vectors, anchors.join(keys, "id"), width, groups, False, negatives,
                    lambda keys: [(-(-key["score"] * least // 100), key["score"] * most // 100) for key in keys])
    return found.select("anchor_id", F.col("key").alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"),
                        F.col("key_score").alias("positive_score"), F.col("score").alias("negative_score"))
