import os

from pyspark.sql import functions as F

from aurum.functions.pricing import PRICES_DDL
from aurum.plans.rebuild import daily_upsert, history_rebuild_diff, land_raw, read_raw, rebuild_clean
from aurum.sources.schemas import LOAD_BATCHES, QUOTES
from aurum.sources.storage import current_version, read_current, write_new_version
from helpers import BACKFILL_AS_OF, BACKFILL_QUOTES, BACKFILL_START, D, rows, ts


def raw_quotes(spark, data, batch_id):
    return spark.createDataFrame(
        [(seq, s, ts(t), None, None, None, c, None, batch_id, ts("2024-02-06T00:00:00")) for s, t, seq, c in data],
        QUOTES)


def batches(spark):
    return spark.createDataFrame([
        (1, "p", D(2024, 1, 1), D(2024, 2, 4), ts("2024-02-05T00:00:00"), ts("2024-02-05T01:00:00"), "succeeded", 8, None),
        (2, "p", D(2024, 1, 1), D(2024, 2, 4), ts("2024-02-06T00:00:00"), ts("2024-02-06T01:00:00"), "succeeded", 1, None),
        (3, "p", D(2024, 1, 1), D(2024, 2, 4), ts("2024-02-07T00:00:00"), None, "failed", None, None),
    ], LOAD_BATCHES)


def test_raw_layer_relanding_is_idempotent_and_rebuild_takes_latest_batch(spark, scratch):
    raw_dir = os.path.join(scratch, "raw")
    first = raw_quotes(spark, BACKFILL_QUOTES, 1)
    land_raw(first, raw_dir)
    land_raw(first, raw_dir)
    land_raw(raw_quotes(spark, [("A", "2024-01-30T00:00:00", 100, 2020.00)], 2), raw_dir)
    # A failed batch's correction must be ignored by the rebuild.
    land_raw(raw_quotes(spark, [("A", "2024-01-31T00:00:00", 101, 9999.00)], 3), raw_dir)
    raw = read_raw(spark, raw_dir)
    assert raw.count() == 10
    rebuilt = {(r.symbol, r.date): r.sar_24k for r in
               rebuild_clean(raw, batches(spark), BACKFILL_START, BACKFILL_AS_OF).collect()}
    assert rebuilt[("A", D(2024, 1, 30))] == 243.54
    assert rebuilt[("A", D(2024, 1, 31))] == 247.22
    assert rebuilt[("A", D(2024, 1, 29))] == 244.75


def test_upsert_actions_and_law(spark):
    stored = spark.createDataFrame([("A", D(2024, 1, 1), 1.0, 1.0, 1.0, None), ("A", D(2024, 1, 2), 2.0, 2.0, 2.0, 2.0),
                                    ("A", D(2024, 1, 3), 3.0, 3.0, 3.0, 3.0)], PRICES_DDL)
    rebuilt = spark.createDataFrame([("A", D(2024, 1, 1), 1.0, 1.0, 1.0, None), ("A", D(2024, 1, 2), 2.5, 2.0, 2.0, 2.0),
                                     ("A", D(2024, 1, 4), 4.0, 4.0, 4.0, 4.0)], PRICES_DDL)
    merged = daily_upsert(stored, rebuilt)
    actions = {r.date.day: r.action for r in merged.collect()}
    assert actions == {1: "unchanged", 2: "updated", 3: "kept", 4: "inserted"}
    again = daily_upsert(merged.drop("action"), rebuilt)
    assert {r.action for r in again.collect()} <= {"unchanged", "kept"}
    diff = {r.date.day: r.status for r in history_rebuild_diff(stored, rebuilt).collect()}
    assert diff == {2: "different", 3: "only_stored", 4: "only_rebuilt"}


def test_versioned_table_switches_only_on_commit(spark, scratch):
    table = os.path.join(scratch, "daily")
    df1 = spark.createDataFrame([("A", D(2024, 1, 1), 1.0, 1.0, 1.0, 1.0)], PRICES_DDL)
    df2 = df1.withColumn("sar_24k", F.lit(2.0))
    write_new_version(spark, df1, table)
    # A half-written version (no commit marker) is never current and never written over.
    os.makedirs(os.path.join(table, "v=000002"))
    assert current_version(spark, table).endswith("v=000001")
    path = write_new_version(spark, df2, table)
    assert path.endswith("v=000003") and not os.listdir(os.path.join(table, "v=000002"))
    assert rows(read_current(spark, table, PRICES_DDL), "sar_24k") == [(2.0,)]
