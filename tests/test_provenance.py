"""Versions of daily closes and the quotes behind published prices, on small made-up quotes."""

from aurum.operators.provenance import close_versions, price_lineage
from aurum.operators.quotes import daily_close, known_before
from aurum.plans.backfill import build_daily
from aurum.sources.schemas import LOAD_BATCHES, QUOTES
from helpers import D, rows, ts


def quote(seq, t, close, batch, received, symbol="G"):
    return (seq, symbol, ts(t), None, None, None, close, None, batch, ts(received))


# A later quote, a late earlier one, one with an equal close, a correction, and one back at an old value.
DATA = [quote(1, "2024-01-02T10:00:00", 100.0, 1, "2024-01-02T11:00:00"),
        quote(1, "2024-01-02T10:00:00", 100.0, 1, "2024-01-02T11:00:00"),
        quote(2, "2024-01-02T15:00:00", 101.0, 1, "2024-01-02T16:00:00"),
        quote(3, "2024-01-02T09:00:00", 50.0, 2, "2024-01-03T08:00:00"),
        quote(4, "2024-01-02T15:00:00", 101.0, 2, "2024-01-03T09:00:00"),
        quote(5, "2024-01-02T15:00:00", 102.0, 3, "2024-01-04T09:00:00"),
        quote(6, "2024-01-02T16:00:00", 101.0, 3, "2024-01-05T09:00:00"),
        quote(7, "2024-01-02T17:00:00", float("nan"), 3, "2024-01-06T09:00:00"),
        quote(6, "2024-01-02T16:00:00", 101.0, 4, "2024-01-04T23:00:00"),
        quote(8, "2024-01-04T16:00:00", 7.0, 9, "2024-01-05T09:00:00")]


def test_versions_follow_each_other(spark):
    got = rows(close_versions(spark.createDataFrame(DATA, QUOTES)).where("date = '2024-01-02'"), "version", "close", "valid_from", "valid_to")
    times = [ts(f"2024-01-{t}:00:00") for t in ("02T11", "02T16", "04T09", "04T23")]
    assert got == list(zip((1, 2, 3, 4), (100.0, 101.0, 102.0, 101.0), times, [*times[1:], None]))


def test_versions_repeat_what_was_known_at_any_time(spark):
    quotes = spark.createDataFrame(DATA, QUOTES)
    versions = close_versions(quotes).collect()
    for moment in ("2024-01-02T11:00:01", "2024-01-03T12:00:00", "2024-01-04T12:00:00", "2024-02-01T00:00:00"):
        held = sorted((v.symbol, v.date, v.close) for v in versions
                      if v.valid_from < ts(moment) and (v.valid_to is None or v.valid_to >= ts(moment)))
        assert held == rows(daily_close(known_before(quotes, ts(moment))), "symbol", "date", "close")


def test_lineage_names_the_first_copy_and_keeps_prices(spark):
    quotes = spark.createDataFrame(DATA, QUOTES)
    start = ts("2024-01-01T00:00:00")
    batches = spark.createDataFrame([(b, p, D(2024, 1, 1), D(2024, 1, 2), start, None, "failed", None, None) for b, p in ((4, "p4"), (3, "p3"))],
                                    LOAD_BATCHES)
    got = price_lineage(quotes, batches, D(2024, 1, 1), D(2024, 1, 5))
    assert rows(got, "date", "source_date", "seq", "batch_id", "provider") == [
        (D(2024, 1, 2), D(2024, 1, 2), 6, 4, "p4"), (D(2024, 1, 3), D(2024, 1, 2), 6, 4, "p4"),
        (D(2024, 1, 4), D(2024, 1, 4), 8, 9, None), (D(2024, 1, 5), D(2024, 1, 4), 8, 9, None)]
    assert rows(got, "symbol", "date", "sar_24k") == rows(build_daily(quotes, D(2024, 1, 1), D(2024, 1, 5)), "symbol", "date", "sar_24k")
