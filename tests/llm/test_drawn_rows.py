"""The rows a mix draws, against a plain walk through every leaf's order."""

import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from aurum.llm.mixing import LEVELS, SEED, leaf_budgets, mix
from aurum.llm.token_counts import count_tokens


def closest_prefix(sizes, target):
    """How many rows from the first on come closest to target tokens; of equally close ones, the most."""
    totals = [0]
    for n in sizes:
        totals.append(totals[-1] + n)
    return max(range(len(totals)), key=lambda i: (-abs(totals[i] - target), i))


@pytest.mark.parametrize("share", [0.2, 0.7, 1.6])
def test_each_leaf_gives_whole_epochs_and_the_closest_prefix(spark, tokenizers, share):
    """Made-up texts of very different lengths, some empty, in leaves of very different sizes."""
    model, dice = os.path.join(tokenizers, "piece_bpe_32k.model"), random.Random(5)
    rows = [(i, dice.choice(["en", "en", "de", None]), dice.choice(["a", "a", "a", "b"]),
             " ".join(dice.choices(["gold", "price", "Unze", "42"], k=dice.choice([0, 1, 3, 9, 60])))) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, lang STRING, source STRING, text STRING")
    domain, weights = F.when(F.col("source") == "a", "x").otherwise("y"), {"domain": {"x": 0.4, "y": 0.6}}

    named = docs.withColumn("domain", domain).na.fill("", ["lang", "source"])
    places = [F.xxhash64(F.lit(SEED), F.lit(epoch).cast("long"), "doc_id", F.xxhash64("text")) for epoch in range(4)]
    measured = count_tokens(named.withColumn("places", F.array(*places)), model, "text").cache()
    budgets = leaf_budgets(measured.groupBy(*LEVELS).agg(F.sum("n_tokens").alias("n_tokens")), weights, share, 3).collect()
    leaves = defaultdict(list)
    for r in measured.collect():
        leaves[r.domain, r.lang, r.source].append(r)
    expected = {}
    for b in budgets:
        epochs, rest = int(b.budget // b.n_tokens), b.budget % b.n_tokens
        order = sorted(leaves[b.domain, b.lang, b.source], key=lambda r: r.places[epochs])
        end = closest_prefix([r.n_tokens for r in order], rest)
        expected |= {r.doc_id: epochs + (i < end) for i, r in enumerate(order) if r.n_tokens}

    got = {r.doc_id: r.copies for r in mix(docs, model, domain, weights, share, 3).collect()}
    assert len(got) == len(rows) and len(set(expected.values())) > 1
    assert {i: got[i] for i in expected} == expected
