"""Streaming jobs: final tables equal the batch operators, across restarts and late quotes."""

import os
import time

from aurum.operators.quality import detect_jumps
from aurum.operators.quotes import daily_close, distinct_quotes, quote_quarantine
from aurum.operators.rollups import monthly_average
from aurum.plans.backfill import build_daily
from aurum.sources.schemas import QUOTES
from aurum.streaming import quotes as sq
from aurum.streaming.alerts import streaming_price_alerts
from helpers import D, rows, ts

START, AS_OF = D(2024, 1, 1), D(2024, 3, 31)


def q(seq, sym, t, close, batch, received):
    return (seq, sym, ts(t), None, None, None, close, None, batch, ts(received))


# Made-up arrivals in three files: repeats, a retried batch, a late quote for an old day,
# a forward-dated quote and an unknown symbol.
FILES = [
    [q(1, "G", "2024-01-02T10:00:00", 2000.0, 1, "2024-01-02T12:00:00"),
     q(1, "G", "2024-01-02T10:00:00", 2000.0, 1, "2024-01-02T12:00:00"),
     q(2, "G", "2024-01-05T10:00:00", 2300.0, 1, "2024-01-05T12:00:00"),
     q(3, "S", "2024-01-03T10:00:00", 25.0, 1, "2024-01-05T12:00:00")],
    [q(2, "G", "2024-01-05T10:00:00", 2300.0, 2, "2024-01-06T12:00:00"),
     q(4, "G", "2024-02-10T10:00:00", 2100.0, 2, "2024-02-10T12:00:00"),
     q(5, "X", "2024-02-10T10:00:00", 1.0, 2, "2024-02-10T12:00:00"),
     q(6, "S", "2024-02-11T10:00:00", None, 2, "2024-02-11T12:00:00")],
    [q(7, "G", "2024-01-03T10:00:00", 2050.0, 3, "2024-03-01T12:00:00"),
     q(8, "G", "2024-01-05T16:00:00", 2310.0, 3, "2024-03-01T12:00:00"),
     q(9, "S", "2024-04-01T10:00:00", 26.0, 3, "2024-03-01T12:00:00"),
     q(10, "S", "2024-01-04T10:00:00", -1.0, 3, "2024-03-02T12:00:00")],
]


def land(spark, landing, batch):
    spark.createDataFrame(batch, QUOTES).coalesce(1).write.mode("append").parquet(landing)
    time.sleep(0.05)


def all_quotes(spark):
    return spark.createDataFrame([r for f in FILES for r in f], QUOTES)


def test_daily_views_survive_restart_and_late_quotes(spark, scratch):
    landing, out, ck = (os.path.join(scratch, p) for p in ("landing", "out", "ck"))
    land(spark, landing, FILES[0])
    land(spark, landing, FILES[1])
    sq.streaming_derived(spark, sq.quote_stream(spark, landing), out, ck, START, AS_OF)
    land(spark, landing, FILES[2])
    got = sq.streaming_derived(spark, sq.quote_stream(spark, landing), out, ck, START, AS_OF)
    quotes = all_quotes(spark)
    daily = build_daily(quotes, START, AS_OF)
    assert rows(got["daily"]) == rows(daily)
    assert rows(got["monthly"]) == rows(monthly_average(daily))
    assert rows(got["jumps"]) == rows(detect_jumps(daily_close(quotes).select("symbol", "date", "close")))
    closes = sq.streaming_daily_close(spark, sq.quote_stream(spark, landing), os.path.join(scratch, "o2"),
                                      os.path.join(scratch, "ck2"))
    assert rows(closes) == rows(daily_close(quotes))


def test_dedupe_emits_each_seq_once_at_first_arrival(spark, scratch):
    landing, out, ck = (os.path.join(scratch, p) for p in ("landing", "out", "ck"))
    land(spark, landing, FILES[0])
    sq.streaming_quote_dedupe(spark, sq.quote_stream(spark, landing), out, ck)
    land(spark, landing, FILES[1])
    land(spark, landing, FILES[2])
    got = sq.streaming_quote_dedupe(spark, sq.quote_stream(spark, landing), out, ck)
    assert got.count() == 10
    assert rows(got) == rows(distinct_quotes(all_quotes(spark)))


def test_seen_quotes_are_known_from_the_output_alone(spark, scratch):
    landing, out, ck = (os.path.join(scratch, p) for p in ("landing", "out", "ck"))
    for f in FILES:
        land(spark, landing, f)
        sq.streaming_quote_dedupe(spark, sq.quote_stream(spark, landing), out, ck)
    emitted = [rows(spark.read.parquet(os.path.join(out, "distinct_quotes", f"epoch={e:012d}")), "seq") for e in range(3)]
    assert emitted == [[(1,), (2,), (3,)], [(4,), (5,), (6,)], [(7,), (8,), (9,), (10,)]]
    assert not os.path.exists(os.path.join(ck, "state"))


def test_late_flags(spark, scratch):
    landing = os.path.join(scratch, "landing")
    for f in FILES:
        land(spark, landing, f)
    got = {r.seq: (r.is_late, r.lag_days) for r in sq.streaming_late_quote_flags(
        spark, sq.quote_stream(spark, landing), os.path.join(scratch, "out"), os.path.join(scratch, "ck")).collect()}
    assert got[7] == (True, 58)
    assert got[8] == (True, 56)
    assert got[2] == (False, 0) and got[3] == (False, 2)
    assert got[10] == (True, 58)
    assert got[9] == (False, -31)
    assert got[4] == (False, 0)


def test_raw_landing_and_quarantine_are_exactly_once(spark, scratch):
    landing = os.path.join(scratch, "landing")
    for f in FILES[:2]:
        land(spark, landing, f)
    raw, ck = os.path.join(scratch, "raw"), os.path.join(scratch, "ck")
    sq.streaming_raw_landing(spark, sq.quote_stream(spark, landing), raw, ck)
    land(spark, landing, FILES[2])
    got = sq.streaming_raw_landing(spark, sq.quote_stream(spark, landing), raw, ck)
    got = sq.streaming_raw_landing(spark, sq.quote_stream(spark, landing), raw, ck)
    assert rows(got) == rows(all_quotes(spark))
    instruments = spark.createDataFrame([("G",), ("S",)], "symbol string")
    routed = sq.streaming_quote_quarantine(spark, sq.quote_stream(spark, landing), instruments,
                                           os.path.join(scratch, "qq"), os.path.join(scratch, "ck3"), START, AS_OF)
    assert rows(routed) == rows(quote_quarantine(all_quotes(spark), instruments, START, AS_OF))
    reasons = {r.seq: r.reason for r in routed.collect()}
    assert reasons[5] == "unknown_symbol" and reasons[6] == "no_close" and reasons[9] == "out_of_range"
    assert reasons[10] == "not_positive" and reasons[1] is None


def test_changelog_snapshots_keep_latest_values(spark, scratch):
    from aurum.streaming.changelog import compact, read_latest, write_epoch

    table = os.path.join(scratch, "log")
    ddl = "symbol STRING, date DATE, close DOUBLE"
    versions = [[("A", D(2024, 1, 1), 1.0), ("B", D(2024, 1, 1), 5.0)], [("A", D(2024, 1, 1), 2.0)],
                [("B", D(2024, 1, 1), 6.0), ("C", D(2024, 1, 2), 7.0)], [("A", D(2024, 1, 1), 3.0)]]
    for epoch, batch in enumerate(versions):
        write_epoch(spark.createDataFrame(batch, ddl), table, epoch)
        if epoch == 1:
            compact(spark, table, ddl, ["symbol", "date"], epoch)
    assert rows(read_latest(spark, table, ddl, ["symbol", "date"])) == [
        ("A", D(2024, 1, 1), 3.0), ("B", D(2024, 1, 1), 6.0), ("C", D(2024, 1, 2), 7.0)]
    assert rows(read_latest(spark, table, ddl, ["symbol", "date"], up_to_epoch=1)) == [
        ("A", D(2024, 1, 1), 2.0), ("B", D(2024, 1, 1), 5.0)]


def test_derived_tables_with_frequent_snapshots(spark, scratch, monkeypatch):
    monkeypatch.setattr(sq, "COMPACT_EVERY", 1)
    landing = os.path.join(scratch, "landing")
    for f in FILES:
        land(spark, landing, f)
    got = sq.streaming_derived(spark, sq.quote_stream(spark, landing), os.path.join(scratch, "out"),
                               os.path.join(scratch, "ck"), START, AS_OF, outputs=("daily",))
    assert rows(got["daily"]) == rows(build_daily(all_quotes(spark), START, AS_OF))
    assert os.listdir(os.path.join(scratch, "out", "daily_close", "_snapshot"))


def test_corrected_redelivery_gives_the_batch_result_and_writes_only_what_changed(spark, scratch):
    landing, out, ck = (os.path.join(scratch, p) for p in ("landing", "out", "ck"))
    for f in FILES:
        land(spark, landing, f)
    sq.streaming_derived(spark, sq.quote_stream(spark, landing, None), out, ck, START, AS_OF)
    # Made up: the same quote again with another close, and an exact repeat of another one.
    again = [q(2, "G", "2024-01-05T17:00:00", 2500.0, 4, "2024-03-05T12:00:00"), FILES[0][3]]
    land(spark, landing, again)
    got = sq.streaming_derived(spark, sq.quote_stream(spark, landing, None), out, ck, START, AS_OF)
    quotes = all_quotes(spark).unionByName(spark.createDataFrame(again, QUOTES))
    daily = build_daily(quotes, START, AS_OF)
    assert rows(got["daily"]) == rows(daily) and rows(got["monthly"]) == rows(monthly_average(daily))
    assert rows(got["jumps"]) == rows(detect_jumps(daily_close(quotes).select("symbol", "date", "close")))
    last = {name: spark.read.parquet(os.path.join(out, name, "epoch=000000000001")) for name in ("daily", "monthly", "jumps")}
    assert rows(last["daily"], "symbol", "date") == [("G", D(2024, 1, d)) for d in range(5, 32)] + [("G", D(2024, 2, d)) for d in range(1, 10)]
    assert rows(last["monthly"], "date") == [(D(2024, 1, 31),), (D(2024, 2, 29),)]
    assert rows(last["jumps"], "date") == [(D(2024, 1, 5),), (D(2024, 2, 10),)]


def test_price_alerts_compare_with_the_last_alert(spark, scratch):
    """Made-up prices: a slow drift alerts; repeats, ignored quotes and restarts raise nothing more."""
    landing, out, ck = (os.path.join(scratch, p) for p in ("landing", "out", "ck"))
    day = "2024-01-{:02d}T10:00:00".format
    steps = [[q(1, "G", day(1), 100.0, 1, day(1)), q(2, "G", day(2), 103.0, 1, day(2)), q(2, "G", day(2), 103.0, 1, day(2)),
              q(20, "S", day(2), None, 1, day(2)), q(21, "S", day(2), -5.0, 1, day(2))],
             [q(3, "G", day(3), 105.0, 2, day(3)), q(4, "G", day(4), 101.0, 2, day(4)), q(22, "T", day(4), 7.0, 2, day(4))],
             [q(3, "G", day(3), 105.0, 3, day(5)), q(5, "G", day(1), 500.0, 3, day(5)), q(6, "G", day(9), 500.0, 3, day(5))],
             [q(7, "G", day(6), 99.0, 4, day(6)), q(23, "S", day(6), 5.0, 4, day(6)), q(24, "T", day(6), 8.0, 4, day(6))]]
    for step in steps:
        land(spark, landing, step)
        got = streaming_price_alerts(spark, sq.quote_stream(spark, landing), out, ck)
    assert rows(got, "seq", "symbol", "reference", "close") == [(3, "G", 100.0, 105.0), (7, "G", 105.0, 99.0), (24, "T", 7.0, 8.0)]
    assert {r["seq"]: r["change"] for r in got.collect()}[3] == 0.05
    assert rows(got, "ts", "received_at")[0] == (ts(day(3)), ts(day(3)))
    assert rows(streaming_price_alerts(spark, sq.quote_stream(spark, landing), out, ck)) == rows(got)
