import os

from aurum.functions.pricing import PRICES_DDL
from aurum.operators.rollups import monthly_average
from aurum.plans.backfill import build_daily
from aurum.plans.refresh import incremental_new_rows, refresh_plan, run_incremental_refresh
from helpers import BACKFILL_AS_OF, BACKFILL_QUOTES, BACKFILL_START, D, quotes_df, rows

FALLBACK = D(2024, 1, 24)


def run_sequence(spark, carry_in):
    quotes = quotes_df(spark, [q for q in BACKFILL_QUOTES if q[0] == "A"])
    stored = spark.createDataFrame([], PRICES_DDL)
    added = []
    for as_of in (D(2024, 1, 26), D(2024, 1, 26), D(2024, 1, 27), D(2024, 1, 31)):
        new = incremental_new_rows(stored, quotes, as_of, FALLBACK, carry_in)
        new_rows = rows(new)
        added.append([r[1] for r in new_rows])
        stored = stored.unionByName(spark.createDataFrame(new_rows, PRICES_DDL))
        stored = spark.createDataFrame(rows(stored), PRICES_DDL)
    return stored, added


def test_default_refresh_leaves_holes(spark):
    stored, added = run_sequence(spark, carry_in=False)
    assert added == [[D(2024, 1, 26)], [], [], [D(2024, 1, 29), D(2024, 1, 30), D(2024, 1, 31)]]
    jan = rows(monthly_average(stored))[0]
    assert jan[2:] == (244.46, 224.09, 213.90, 183.34)


def test_carry_in_refresh_equals_backfill(spark):
    stored, added = run_sequence(spark, carry_in=True)
    assert added[2] == [D(2024, 1, 27)]
    assert added[3] == [D(2024, 1, 28), D(2024, 1, 29), D(2024, 1, 30), D(2024, 1, 31)]
    full = build_daily(quotes_df(spark, [q for q in BACKFILL_QUOTES if q[0] == "A"]), FALLBACK,
                       D(2024, 1, 31))
    assert rows(stored) == rows(full)


def test_late_quote_changes_no_stored_day(spark):
    stored, _ = run_sequence(spark, carry_in=False)
    late = quotes_df(spark, [q for q in BACKFILL_QUOTES if q[0] == "A"] + [("A", "2024-01-30T00:00:00", 99, 5000.0)])
    assert incremental_new_rows(stored, late, D(2024, 1, 31), FALLBACK).count() == 0


def test_refresh_publishes_only_when_rows_are_added(spark, scratch):
    quotes = quotes_df(spark, BACKFILL_QUOTES)
    empty = spark.createDataFrame([], PRICES_DDL)
    first = run_incremental_refresh(spark, empty, quotes, BACKFILL_AS_OF, os.path.join(scratch, "r1"),
                                    BACKFILL_START)
    assert first.count() == 12
    assert os.path.isdir(os.path.join(scratch, "r1", "published", "monthly"))
    again = run_incremental_refresh(spark, first, quotes, BACKFILL_AS_OF, os.path.join(scratch, "r2"),
                                    BACKFILL_START)
    assert again.count() == 12
    assert not os.path.exists(os.path.join(scratch, "r2", "published"))


def test_refresh_refuses_to_publish_over_its_input(spark, scratch):
    quotes = quotes_df(spark, BACKFILL_QUOTES)
    empty = spark.createDataFrame([], PRICES_DDL)
    try:
        run_incremental_refresh(spark, empty, quotes, BACKFILL_AS_OF, os.path.join(scratch, "in", "run"),
                                BACKFILL_START, reads=(os.path.join(scratch, "in"),))
    except ValueError:
        pass
    else:
        raise AssertionError("publishing over an input path must be refused")


def test_refresh_plan(spark):
    quotes = quotes_df(spark, BACKFILL_QUOTES + [("C", "2024-01-20T00:00:00", 20, 1.0)])
    stored = spark.createDataFrame([("A", D(2024, 1, 29), 1.0, 1.0, 1.0, 1.0),
                                    ("Z", D(2024, 2, 4), 1.0, 1.0, 1.0, 1.0)], PRICES_DDL)
    plan = {r.symbol: r for r in refresh_plan(quotes, stored.select("symbol"), stored, BACKFILL_AS_OF,
                                              FALLBACK).collect()}
    assert plan["A"].window_start == D(2024, 1, 30) and plan["A"].has_quotes and plan["A"].needs_run
    assert plan["B"].high_water_mark is None and plan["B"].window_start == FALLBACK and plan["B"].has_quotes
    assert plan["C"].has_quotes is False
    assert plan["Z"].needs_run is False and plan["Z"].has_quotes is False


def test_restarted_refresh_reuses_committed_rows(spark, scratch):
    quotes = quotes_df(spark, BACKFILL_QUOTES)
    empty = spark.createDataFrame([], PRICES_DDL)
    run = os.path.join(scratch, "run")
    first = rows(run_incremental_refresh(spark, empty, quotes, BACKFILL_AS_OF, run, BACKFILL_START))
    # The quotes change after the stop; the restarted run keeps what it had committed.
    later = quotes_df(spark, BACKFILL_QUOTES + [("A", "2024-01-27T00:00:00", 50, 1.0)])
    again = rows(run_incremental_refresh(spark, empty, later, BACKFILL_AS_OF, run, BACKFILL_START))
    assert again == first
