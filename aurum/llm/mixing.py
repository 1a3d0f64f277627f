"""Mixing sources to target weights: a token budget handed down a tree of domains, languages and sources."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aurum.llm.tables import read_corpus, restored, set_aside, stored
from aurum.llm.token_counts import count_tokens
from aurum.llm.vocabulary import tokenizer_path
from aurum.operators.joins import sized_broadcast

LEVELS = ["domain", "lang", "source"]
# Documents of a leaf are put in order by a 64-bit hash; its highest bits deal them into so many slots.
SLOT_BITS = 10

# The weight that all unlisted names of a level share, by their tokens.
OTHERS = "*"

# Which sources are crawled and what share of the tokens each domain and language should have.
CRAWLED = ["src0"]
WEIGHTS = {"domain": {"crawl": 0.25, "curated": 0.75}, "lang": {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.13, "": 0.01, OTHERS: 0.01}}
SEED = 17


def domain_of_source() -> Column:
    return F.when(F.col("source").isin(CRAWLED), "crawl").otherwise("curated")


def _weight(level: str, weights: Mapping[str, Mapping[str, float]]) -> Column:
    """A node's weight among its siblings, for unlisted names the one they share; 1 where the level has no weights."""
    own = weights.get(level)
    if own is None:
        return F.lit(1.0)
    listed = F.create_map(*[F.lit(x) for pair in own.items() if pair[0] != OTHERS for x in pair])
    return F.coalesce(listed[F.col(level)], F.lit(float(own.get(OTHERS, 0))))


def _nodes(weighted: DataFrame, depth: int, weights: Mapping[str, Mapping[str, float]]) -> DataFrame:
    """The tokens and weight of every node of a level, below one root."""
    level, parents = LEVELS[depth - 1], ["root", *LEVELS[: depth - 1]]
    unlisted = ~F.col(level).isin([name for name in weights.get(level, ()) if name != OTHERS]) if level in weights else F.lit(False)
    siblings = Window.partitionBy(*parents, "unlisted")
    return (weighted.withColumn("root", F.lit(0)).groupBy(*parents, level).agg(F.sum("n_tokens").alias("n_tokens"))
            .withColumn("unlisted", unlisted)
            .withColumn("weight", _weight(level, weights) * F.when(F.col("unlisted"), F.col("n_tokens") / F.sum("n_tokens").over(siblings)).otherwise(1.0))
            .drop("unlisted"))


def _exact_total(weighted: DataFrame, weights: Mapping[str, Mapping[str, float]], max_epochs: int) -> DataFrame:
    """(exact): the most tokens of which every node with a target weight can give just its part."""
    targets, parents = weighted.sparkSession.range(1).select(F.lit(0).alias("root"), F.lit(1.0).alias("target")), ["root"]
    for depth in range(1, 1 + max((i for i, level in enumerate(LEVELS, 1) if level in weights), default=0)):
        part = F.col("weight") / F.sum("weight").over(Window.partitionBy(*parents))
        nodes = _nodes(weighted, depth, weights).withColumn("part", part).join(targets.drop("n_tokens"), parents)
        parents = ["root", *LEVELS[:depth]]
        targets = nodes.select(*parents, "n_tokens", (F.col("target") * F.col("part")).alias("target"))
    return targets.agg(F.min(F.col("n_tokens") * max_epochs / F.col("target")).alias("exact"))


def _share(nodes: DataFrame, parents: list[str], level: str) -> DataFrame:
    """Split each parent's budget `above` among its children by weight, none above its capacity.

    What a full child leaves goes to its siblings by weight. With the children in order of
    capacity for their weight, the full ones come first; `rate` is the budget for a unit of weight
    that the others then get.
    """
    group = Window.partitionBy(*parents)
    order = group.orderBy("ratio", level)
    left = F.col("above") - F.coalesce(F.sum("capacity").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    return (nodes.withColumn("ratio", F.col("capacity") / F.col("weight"))
            .withColumn("rate", left / open_weight)
            .withColumn("rate", F.max(F.when(F.col("ratio") > F.col("rate"), F.col("rate"))).over(group))
            .withColumn("budget", F.least("capacity", F.coalesce(F.col("rate") * F.col("weight"), "capacity"))))


def leaf_budgets(leaves: DataFrame, weights: Mapping[str, Mapping[str, float]], share: float, max_epochs: int,
                 extend: bool = False) -> DataFrame:
    """(domain, lang, source, n_tokens, budget): the tokens to draw from every leaf with weight.

    leaves has the tokens of each leaf, share is the part of all tokens to draw. With extend, more
    are drawn if there are enough to meet the weights exactly. A leaf gives at
    most max_epochs times its tokens. A shortage is made up by siblings first; what they lack too,
    their parent's siblings make up, and so on up to the root.
    """
    weighted = leaves.where("n_tokens > 0")
    for level in LEVELS:
        weighted = weighted.where(_weight(level, weights) > 0)
    budgets, parents = leaves.agg((F.sum("n_tokens") * share).alias("budget")).withColumn("root", F.lit(0)), ["root"]
    if extend:
        exact = _exact_total(weighted, weights, max_epochs)
        budgets = budgets.crossJoin(exact).select("root", F.greatest("budget", "exact").alias("budget"))
    for depth, level in enumerate(LEVELS, 1):
        path = ["root", *LEVELS[:depth]]
        nodes = _nodes(weighted, depth, weights).withColumn("capacity", (F.col("n_tokens") * max_epochs).cast("double"))
        above = budgets.select(*parents, F.col("budget").alias("above"))
        budgets = _share(nodes.join(above, parents), parents, level).select(*path, "n_tokens", "budget")
        parents = path
    return budgets.drop("root")


def _ordered(rows: DataFrame, seed: int) -> DataFrame:
    """Each row's place in its leaf's order for the epoch that is drawn in part."""
    place = F.xxhash64(F.lit(seed), "epochs", "_id", "_text_hash")
    return rows.withColumn("place", place).withColumn("slot", F.shiftright("place", 64 - SLOT_BITS))


def _cuts(measured: DataFrame, budgets: DataFrame, seed: int) -> DataFrame:
    """For every leaf: its whole epochs, and the slot and place where the prefix of the next one ends.

    Tokens are summed by slot first, so only the rows of one slot of a leaf are put in order.
    """
    leaves = budgets.select(*LEVELS, F.floor(F.col("budget") / F.col("n_tokens")).alias("epochs"),
                            (F.col("budget") % F.col("n_tokens")).alias("rest"))
    rows = _ordered(measured.join(sized_broadcast(leaves), LEVELS), seed)
    leaf = Window.partitionBy(*LEVELS)
    slots = (rows.groupBy(*LEVELS, "epochs", "rest", "slot").agg(F.sum("n_tokens").alias("tokens"))
             .withColumn("before", F.sum("tokens").over(leaf.orderBy("slot")) - F.col("tokens"))
             .where("before <= rest and rest < before + tokens")
             .select(*LEVELS, "epochs", F.col("slot").alias("last_slot"), (F.col("rest") - F.col("before")).alias("room")))
    last = (rows.drop("epochs", "rest").join(sized_broadcast(slots), LEVELS).where("slot = last_slot")
            .withColumn("so_far", F.sum("n_tokens").over(leaf.orderBy("place"))))
    return last.groupBy(*LEVELS, "epochs", "last_slot").agg(
        F.max(F.when(F.col("so_far") - F.col("n_tokens") / 2 <= F.col("room"), F.col("place"))).alias("last_place"))


def _mixed(docs: DataFrame, tokenizer: str, domain: Column, weights: Mapping[str, Mapping[str, float]],
           share: float, max_epochs: int, seed: int = SEED, id_col: str = "doc_id", text_col: str = "text",
           extend: bool = False) -> DataFrame:
    """The columns of docs set aside, with `copies` and `domain`."""
    keyed = docs.select(
        *set_aside(docs), F.col(id_col).alias("_id"), F.col(text_col).alias("_body"),
        F.xxhash64(text_col).alias("_text_hash"), domain.alias("domain"),
        F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("source", F.lit("")).alias("source"))
    keys = ["_id", "_text_hash", *LEVELS]
    measured = stored(count_tokens(keyed.select(*keys, "_body"), tokenizer, "_body"), "mixing")
    leaves = measured.groupBy(*LEVELS).agg(F.sum("n_tokens").alias("n_tokens"))
    cuts = stored(_cuts(measured, leaf_budgets(leaves, weights, share, max_epochs, extend), seed), "mixing")
    drawn = F.col("slot") < F.col("last_slot")
    drawn = drawn | ((F.col("slot") == F.col("last_slot")) & (F.col("place") <= F.coalesce("last_place", F.lit(-(2**63)))))
    placed = _ordered(keyed.join(sized_broadcast(cuts), LEVELS, "left"), seed)
    return placed.select(*[f"`_own_{c}`" for c in docs.columns], "domain",
                         F.coalesce(F.col("epochs") + drawn.cast("int"), F.lit(0)).cast("int").alias("copies"))


def mix(docs: DataFrame, *args, **options) -> DataFrame:
    """docs with `copies`, how often each row is drawn, and `domain`; columns of docs with these names give way.

    Every leaf has its own seeded order of rows in each epoch. It gives whole epochs, then the
    prefix of the next that comes closest to its budget. Null languages and sources count as
    empty names. Equal rows are drawn alike; rows without tokens come along with their neighbours.
    Takes the tokenizer's path, the domain of a row, the target weights, the share of all tokens to
    draw, and the most epochs, as draw() does.
    """
    return _mixed(docs, *args, **options).select(*restored(docs, ["domain", "copies"]), "domain", "copies")


def draw(docs: DataFrame, *args, **options) -> DataFrame:
    """The rows of docs that mix() draws, each as often as it says."""
    drawn = _mixed(docs, *args, **options).where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    return drawn.select(*restored(docs))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often every document is drawn for a mix of half the corpus's tokens, in at most two epochs."""
    docs = read_corpus(spark, tables_dir, "documents").select("doc_id", "lang", "source", "text")
    mixed = mix(docs, tokenizer_path("piece_bpe_32k.model"), domain_of_source(), WEIGHTS, share=0.5, max_epochs=2)
    return mixed.select("doc_id", "domain", "lang", "source", "copies")
