import hashlib
import math
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from aurum.llm.components import components
from aurum.llm.exact_copies import drop_exact_copies, mark_exact_copies, split_copies
from aurum.llm.near_copies import BAND, MARGIN, REGISTERS, _tiled, drop_near_copies, near_copy_groups
from samples import BASE


def test_exact_copies_match_a_plain_grouping(spark, docs):
    more = docs.union(spark.range(100, 400).selectExpr("id", "'often'", "'en'", "'src0'", "'x'"))  # one frequent text
    groups = defaultdict(list)
    for row in more.collect():
        groups[row.text or ""].append(row.doc_id)
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in mark_exact_copies(more).collect()}
    assert split_copies(more, "doc_id", "text")[1].count() > 290  # dropped before the shuffle
    assert got == {i: (max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())
                   for text, ids in groups.items() for i in ids}
    kept = drop_exact_copies(more)
    assert kept.columns == more.columns and kept.count() == len(groups)


def test_one_of_equal_rows_stays(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, "b"), (None, "b")], "doc_id long, text string")
    assert sorted(map(str, drop_exact_copies(rows).collect())) == ["Row(doc_id=1, text='a')", "Row(doc_id=None, text='b')"]
    assert drop_exact_copies(rows.limit(0)).count() == 0


def brute_force(texts, percent):
    sets = {}
    for i, text in texts.items():
        words = [w for w in "".join(c.lower() if c.isascii() else c for c in text or "").split()]
        sets[i] = {tuple(words[k : k + 5]) for k in range(len(words) - 4)} or ({tuple(words)} if words else set())
    group = {i: i for i in texts}
    changed = True
    while changed:
        changed = False
        for i in texts:
            for j in texts:
                shared = len(sets[i] & sets[j])
                if shared and 100 * shared >= percent * len(sets[i] | sets[j]) and group[j] < group[i]:
                    group[i], changed = group[j], True
    return {i: (len(sets[i]), group[i], group[i] == i) for i in texts}


def test_estimates_miss_fewer_pairs_than_bands():
    for similarity in (0.8, 0.85):
        least = math.ceil(REGISTERS * (similarity - MARGIN))
        too_low = sum(math.comb(REGISTERS, k) * similarity**k * (1 - similarity) ** (REGISTERS - k) for k in range(least))
        assert too_low < (1 - similarity**BAND) ** (REGISTERS // BAND)


def test_tiles_need_no_task_with_a_whole_group(spark):
    rows = spark.range(1000).selectExpr("id", "if(id < 990, 0, id) key")
    tiled = _tiled(rows, ["key"], F.lit(1), 100)
    assert "Window" not in tiled._jdf.queryExecution().optimizedPlan().toString()
    tiles = {r.id: set(r.tiles) for r in tiled.collect()}
    assert set(tiles) == set(range(990)) and all(tiles[0] & other for other in tiles.values())
    sizes = Counter(tile for own in tiles.values() for tile in own)
    assert max(sizes.values()) < 300


def test_near_copies_match_brute_force(spark, docs):
    rng = random.Random(5)
    texts = {r.doc_id: r.text for r in docs.collect()}
    base = BASE.split()
    for i in range(100, 160):  # variants that chain from one to the next
        base = [f"new{i}_{k}" if rng.random() < 0.02 else w for k, w in enumerate(base)]
        texts[i] = " ".join(base)
    frame = spark.createDataFrame([(i, t) for i, t in texts.items()], "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_copy_groups(frame).collect()}
    assert got == brute_force(texts, 85)


def test_near_copies_keep_columns_and_take_odd_rows(spark, docs):
    kept = drop_near_copies(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {0, 1, 2, 3, 4, 5, 7, 10, 12, 13}
    assert near_copy_groups(docs.limit(0)).count() == 0
    odd = spark.createDataFrame([(None, BASE), (None, BASE), (7, BASE), (7, "x")], "doc_id long, text string")
    assert sorted(((r.doc_id or 0, r.kept) for r in near_copy_groups(odd).collect())) == [(0, True), (0, True), (7, True), (7, True)]


def test_components_of_a_long_chain(spark):
    edges = spark.range(1, 200).selectExpr("(id * 37) % 200 a", "((id - 1) * 37) % 200 b")
    assert {r.component for r in components(edges).collect()} == {0}
    assert components(edges.limit(0)).count() == 0
