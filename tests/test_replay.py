"""The scheduled replay against a plain-Python simulation of the same schedule."""

import datetime as dt
import os
import random

import pytest

from aurum.plans.replay import read_replayed, replay
from aurum.sources.schemas import LOAD_BATCHES, QUOTES
from helpers import D, rows, ts

FALLBACK = D(2024, 1, 1)


def numpy_round(x):
    import numpy as np

    return float(np.round(x, 2))


def simulate(quotes, batches, carry_in, fallback=FALLBACK, n_runs=None):
    """Brute force: rerun every refresh, or the first ``n_runs``, from scratch on plain Python rows."""
    runs = sorted((b for b in batches if b[6] == "succeeded" and b[5] is not None), key=lambda b: (b[5], b[0]))
    finished = {b[0]: b[5] for b in batches if b[6] == "succeeded" and b[5] is not None}
    stored = {}
    for run in runs[:n_runs]:
        as_of, fin = run[3], run[5]
        visible = [q for q in quotes if q[8] in finished and finished[q[8]] <= fin
                   and q[6] is not None and q[6] == q[6] and q[2] is not None]
        by_symbol = {}
        for q in visible:
            by_symbol.setdefault(q[1], []).append(q)
        symbols = set(by_symbol) | {s for s, _ in stored}
        for sym in symbols:
            days = [d for s, d in stored if s == sym]
            mark = max(days) if days else None
            start = mark + dt.timedelta(days=1) if mark else fallback
            if start > as_of:
                continue
            last = {}
            for q in by_symbol.get(sym, ()):
                d = q[2].date()
                if start <= d <= as_of:
                    key = (q[2], q[0], q[6])
                    if d not in last or key > last[d]:
                        last[d] = key
            if not last and not (carry_in and mark):
                continue
            first = min(last) if last else None
            day = start if (carry_in and mark) else first
            carried = stored[(sym, mark)] if (carry_in and mark) else None
            while day <= as_of:
                if day in last:
                    g = (last[day][2] / 31.1034768) * 3.75
                    carried = tuple(numpy_round(g * (k / 24)) for k in (24, 22, 21, 18))
                stored[(sym, day)] = carried
                day += dt.timedelta(days=1)
    return sorted((s, d, *p) for (s, d), p in stored.items())


# Made-up deliveries: a failed batch, its retry, a late correction and days skipped between runs.
QUOTE_ROWS = [
    (1, "G", ts("2024-01-02T10:00:00"), None, None, None, 2000.0, None, 10, ts("2024-01-02T12:00:00")),
    (2, "G", ts("2024-01-03T10:00:00"), None, None, None, 2010.0, None, 10, ts("2024-01-03T12:00:00")),
    (3, "G", ts("2024-01-05T10:00:00"), None, None, None, 2030.0, None, 11, ts("2024-01-05T12:00:00")),
    (3, "G", ts("2024-01-05T10:00:00"), None, None, None, 2030.0, None, 12, ts("2024-01-06T12:00:00")),
    (4, "G", ts("2024-01-04T10:00:00"), None, None, None, 1990.0, None, 13, ts("2024-01-08T12:00:00")),
    (5, "G", ts("2024-01-09T10:00:00"), None, None, None, 2050.0, None, 13, ts("2024-01-09T12:00:00")),
    (6, "H", ts("2024-01-06T10:00:00"), None, None, None, 30.0, None, 12, ts("2024-01-06T12:00:00")),
    (7, "H", ts("2024-01-07T10:00:00"), None, None, None, float("nan"), None, 13, ts("2024-01-07T12:00:00")),
    (8, "H", ts("2024-01-10T10:00:00"), None, None, None, 31.0, None, 14, ts("2024-01-10T12:00:00")),
]
BATCH_ROWS = [
    (10, "p", D(2024, 1, 1), D(2024, 1, 3), ts("2024-01-03T12:00:00"), ts("2024-01-03T13:00:00"), "succeeded", 2, None),
    (11, "p", D(2024, 1, 4), D(2024, 1, 5), ts("2024-01-05T12:00:00"), None, "failed", None, None),
    (12, "p", D(2024, 1, 4), D(2024, 1, 6), ts("2024-01-06T12:00:00"), ts("2024-01-06T13:00:00"), "succeeded", 2, 11),
    (13, "p", D(2024, 1, 7), D(2024, 1, 9), ts("2024-01-09T12:00:00"), ts("2024-01-09T13:00:00"), "succeeded", 3, None),
    (14, "p", D(2024, 1, 10), D(2024, 1, 12), ts("2024-01-12T12:00:00"), ts("2024-01-12T13:00:00"), "succeeded", 1, None),
]


def test_replay_matches_brute_force(spark, scratch):
    quotes = spark.createDataFrame(QUOTE_ROWS, QUOTES)
    batches = spark.createDataFrame(BATCH_ROWS, LOAD_BATCHES)
    for carry_in in (False, True):
        got = rows(replay(spark, quotes, batches, os.path.join(scratch, f"r{carry_in}"), FALLBACK, carry_in))
        assert got == simulate(QUOTE_ROWS, BATCH_ROWS, carry_in)


def test_replay_resumes_after_a_stop(spark, scratch):
    quotes = spark.createDataFrame(QUOTE_ROWS, QUOTES)
    state = os.path.join(scratch, "resume")
    partial = spark.createDataFrame(BATCH_ROWS[:3], LOAD_BATCHES)
    replay(spark, quotes, partial, state, FALLBACK)
    finished = sorted(os.listdir(os.path.join(state, "marks")))
    full = spark.createDataFrame(BATCH_ROWS, LOAD_BATCHES)
    got = rows(replay(spark, quotes, full, state, FALLBACK))
    assert sorted(os.listdir(os.path.join(state, "marks")))[:len(finished)] == finished
    assert got == simulate(QUOTE_ROWS, BATCH_ROWS, False)


def test_pending_closes_wait_for_a_later_run(spark, scratch):
    # Made-up schedule: two batches finish together, the run dates step back, and quotes are dated ahead.
    def quote(seq, day, batch):
        return (seq, "G", ts(f"2024-01-{day:02d}T10:00:00"), None, None, None, 2000.0 + seq, None, batch, ts("2024-01-02T12:00:00"))

    def batch(number, end, finished):
        return (number, "p", D(2024, 1, 1), D(2024, 1, end), ts("2024-01-02T12:00:00"), ts(f"2024-01-{finished:02d}T13:00:00"),
                "succeeded", 1, None)

    quote_rows = [quote(1, 3, 20), quote(2, 9, 20), quote(3, 5, 21), quote(4, 9, 21), quote(5, 12, 21), quote(6, 30, 22), quote(7, 7, 23)]
    batch_rows = [batch(20, 4, 4), batch(21, 8, 4), batch(22, 6, 9), batch(23, 14, 14), batch(24, 20, 20)]
    quotes, batches = spark.createDataFrame(quote_rows, QUOTES), spark.createDataFrame(batch_rows, LOAD_BATCHES)
    for carry_in in (False, True):
        state = os.path.join(scratch, f"pending-{carry_in}")
        assert rows(replay(spark, quotes, batches, state, FALLBACK, carry_in)) == simulate(quote_rows, batch_rows, carry_in)
        # Only the quote dated after the last run is still waiting.
        assert [r.date for r in spark.read.parquet(f"{state}/pending/run=000005").collect()] == [D(2024, 1, 30)]


def made_up_schedule(n_runs, seed):
    """Made-up deliveries of three symbols: late, repeated and forward-dated quotes, and run dates that step back."""
    draw, first = random.Random(seed), D(2024, 1, 1)
    batch_rows, quote_rows = [], []
    for b in range(n_runs):
        end = first + dt.timedelta(days=max(0, 2 * b + draw.randint(-9, 3)))
        finished = ts("2024-01-02T12:00:00") + dt.timedelta(hours=b - b % 3 if draw.random() < 0.3 else b)
        batch_rows.append((b, "p", first, end, finished, finished, "succeeded", 1, None))
        for _ in range(draw.randint(0, 3)):
            day = dt.datetime.combine(end, dt.time(10)) + dt.timedelta(days=draw.choice([-30, -6, -3, -1, 0, 0, 2, 7, 40]))
            quote_rows.append((len(quote_rows), draw.choice("GHI"), day, None, None, None, draw.uniform(1000, 2000), None, b, finished))
    return quote_rows, batch_rows


@pytest.mark.parametrize("carry_in", [False, True])
def test_replay_in_parts_matches_brute_force_after_every_run(spark, scratch, carry_in):
    for seed, at_once in ((1, 100), (2, 7)):
        quote_rows, batch_rows = made_up_schedule(24, seed)
        quotes, batches = spark.createDataFrame(quote_rows, QUOTES), spark.createDataFrame(batch_rows, LOAD_BATCHES)
        state = os.path.join(scratch, f"parts-{seed}")
        assert rows(replay(spark, quotes, batches, state, FALLBACK, carry_in, at_once)) == simulate(quote_rows, batch_rows, carry_in)
        for run in (5, 16):
            assert rows(read_replayed(spark, state, run)) == simulate(quote_rows, batch_rows, carry_in, n_runs=run)


def n_jobs(spark, scratch, n_runs, carry_in):
    """Spark jobs of a replay of ``n_runs`` runs."""
    quote_rows, batch_rows = made_up_schedule(n_runs, 3)
    quotes, batches = spark.createDataFrame(quote_rows, QUOTES), spark.createDataFrame(batch_rows, LOAD_BATCHES)
    group = f"replay of {n_runs} runs, {carry_in}, {scratch}"
    spark.sparkContext.setJobGroup(group, group)
    try:
        replay(spark, quotes, batches, os.path.join(scratch, f"{n_runs}-{carry_in}"), FALLBACK, carry_in)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))


@pytest.mark.parametrize("carry_in", [False, True])
def test_more_runs_take_no_more_jobs(spark, scratch, carry_in):
    assert 0 < n_jobs(spark, scratch, 32, carry_in) < 2 * n_jobs(spark, scratch, 8, carry_in)


def test_carrying_in_takes_no_more_jobs_than_starting_anew(spark, scratch):
    assert 0 < n_jobs(spark, scratch, 8, True) <= n_jobs(spark, scratch, 8, False)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("carry_in", [False, True])
def test_replay_matches_brute_force_on_tables(spark, data_dir, scratch, folder, carry_in):
    import duckdb

    from aurum import jobs

    tables = os.path.join(data_dir, folder)
    con = duckdb.connect()
    quote_rows = con.execute(
        f"SELECT seq, symbol, ts, open, high, low, close, volume, batch_id, received_at "
        f"FROM read_parquet('{tables}/quotes.parquet')").fetchall()
    batch_rows = con.execute(
        f"SELECT batch_id, provider, window_start, window_end, started_at, finished_at, status, rows_reported, "
        f"retry_of FROM read_parquet('{tables}/load_batches.parquet')").fetchall()
    want = simulate(quote_rows, batch_rows, carry_in, fallback=jobs.START)
    job = jobs.scheduled_refresh_replay_carry_in if carry_in else jobs.scheduled_refresh_replay
    assert rows(job(spark, tables)) == want
