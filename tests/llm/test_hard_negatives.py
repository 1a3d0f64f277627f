import numpy as np
from pyspark.sql import functions as F

from aurum.llm.hard_negatives import LengthBuckets, hard_negatives


def best(scores, ids, fits, k):
    return sorted(((-int(scores[i]), ids[i]) for i in np.flatnonzero(fits)))[:k]


def test_bucket_search_equals_scoring_everything():
    rng = np.random.default_rng(1)
    for spread in (1, 4):  # vectors of similar and of very different lengths, around a few directions
        centres = rng.normal(size=(6, 12))
        vectors = (centres[rng.integers(0, 6, 5000)] + rng.normal(size=(5000, 12)) * 0.2) * np.exp(rng.normal(size=(5000, 1)) * spread) * 256
        vectors = vectors.astype(np.int64)
        ids, labels = rng.permutation(5000), rng.integers(0, 4, 5000)
        index = LengthBuckets(ids, labels, vectors)
        for at in range(0, 5000, 100):
            scores = vectors @ vectors[at]
            top = int(np.partition(scores, -50)[-50])
            ranges = [(top // 2, top), (top // 4, top // 3), (-(2**63), 2**63 - 1)]
            for same in (True, False):
                found = index.search(ids[at], labels[at], vectors[at], same, ranges, 3)
                for (low, high), (got, values) in zip(ranges, found, strict=True):
                    fits = ((labels == labels[at]) == same) & (ids != ids[at]) & (scores >= low) & (scores <= high)
                    assert list(zip((-values).tolist(), got.tolist(), strict=True)) == best(scores, ids, fits, 3)


def test_hard_negatives_match_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = {i: rng.normal(size=6).round(1).tolist() for i in range(700)} | {i: [0.5] * 6 for i in range(700, 900)}
    labels = {i: int(rng.integers(0, 3)) for i in vectors}
    odd = [(1000, None, 1), (1050, [None] * 6, 1), (1100, [float("nan")] * 6, 1), (1150, [1.0] * 6, None), (None, [1.0] * 6, 1),
           (50, vectors[50], labels[50]), (1200, [], 1)]
    rows = [(i, vectors[i], labels[i]) for i in vectors] + odd
    frame = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, label int, keys string")
    got = {}
    for r in hard_negatives(frame, F.col("id") % 50 == 0).collect():
        got.setdefault((r.anchor_id, r.positive_id, r.positive_score), {})[r["rank"]] = (-r.negative_score, r.negative_id)
    ids = np.array([*vectors, 1200])
    own = np.array([*labels.values(), 1])
    whole = np.vstack([np.floor(np.array(list(vectors.values()), np.float32).astype(float) * 256).astype(int), np.zeros((1, 6), int)])
    expected = {}
    for at in np.flatnonzero(ids % 50 == 0):
        scores = whole @ whole[at]
        for score, positive in best(scores, ids, (own == own[at]) & (ids != ids[at]), 5):
            fits = (own != own[at]) & (100 * scores >= -50 * score) & (100 * scores <= -95 * score)
            if found := best(scores, ids, fits, 3):
                expected[int(ids[at]), positive, -score] = dict(enumerate(found, 1))
    assert got == expected
    assert hard_negatives(frame.limit(0), F.col("id") % 50 == 0).count() == 0
