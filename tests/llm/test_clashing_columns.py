"""Tables may have columns with the names that the operators use themselves."""

import pytest
from pyspark.sql import functions as F

from aurum.llm.exact_copies import RESULTS, drop_exact_copies, mark_exact_copies
from aurum.llm.mixing import domain_of_source, draw, mix
from aurum.llm.near_copies import drop_near_copies
from aurum.llm.nearest import highest_products
from aurum.llm.token_counts import count_tokens

NAMES = ["kept", "keep_id", "_size", "text_sha256", "copies", "_domain", "domain", "_dropped", "dropped", "_text", "_id", "copy", "n_tokens"]


@pytest.fixture
def crowded(spark, docs):
    return docs.select("doc_id", "text", "lang", "source", *[F.lit(name).alias(name) for name in NAMES])


def own_values(df):
    return {tuple(r[name] for name in NAMES) for r in df.collect()}


def test_operators_that_drop_rows_keep_all_columns(crowded, tokenizers):
    for kept in (drop_exact_copies(crowded), drop_near_copies(crowded),
                 draw(crowded, f"{tokenizers}/piece_bpe_32k.model", domain_of_source(), {}, share=1.0, max_epochs=1)):
        assert kept.columns == crowded.columns and own_values(kept) == {tuple(NAMES)}


def test_operators_that_add_columns_replace_those_of_the_same_name(crowded, tokenizers):
    marked = mark_exact_copies(crowded)
    assert marked.columns == [c for c in crowded.columns if c not in RESULTS] + RESULTS and marked.where("kept").count() == 12
    mixed = mix(crowded, f"{tokenizers}/piece_bpe_32k.model", domain_of_source(), {}, share=1.0, max_epochs=1)
    assert {r.domain for r in mixed.collect()} == {"crawl", "curated"} and mixed.columns.count("copies") == 1
    counted = count_tokens(crowded, f"{tokenizers}/piece_bpe_32k.model")
    assert counted.agg(F.max("n_tokens")).first()[0] > 1000 and "_text" in counted.columns


def test_repeated_vectors_count_once(spark):
    rows = [(i, [float(i), 1.0]) for i in range(6)]
    found = highest_products(spark.createDataFrame([*rows, rows[5], rows[5], rows[3]], "vec_id long, embedding array<float>"), F.col("id") == 5, k=4)
    assert [r.vec_id for r in found.orderBy("rank").collect()] == [4, 3, 2, 1]
