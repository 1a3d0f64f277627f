"""Publications: complete or unseen, continued by the next run, compared key by key."""

import os

import pytest

from aurum import jobs
from aurum.__main__ import main
from aurum.functions.pricing import PRICES_DDL
from aurum.operators.rollups import monthly_average, yearly_average
from aurum.plans import publication
from aurum.plans.backfill import build_daily, read_all_tables, read_published
from aurum.sources.schemas import PRICE_HISTORY, QUOTES
from helpers import BACKFILL_QUOTES, BACKFILL_START, D, quotes_df, rows, ts


def test_runs_continue_from_what_was_published(spark, scratch):
    place, quotes = os.path.join(scratch, "prices"), quotes_df(spark, BACKFILL_QUOTES)
    first = publication.refresh(spark, quotes, D(2024, 1, 27), place, start=BACKFILL_START)
    before = rows(read_published(spark, first.daily_path))
    assert [r[1] for r in before] == [D(2024, 1, 26), D(2024, 1, 27)]
    # A correction of a stored day arrives too late to change it.
    late = quotes.unionByName(quotes_df(spark, [("A", "2024-01-26T12:00:00", 90, 1.0)]))
    second = publication.refresh(spark, late, D(2024, 2, 5), place, start=BACKFILL_START)
    daily = read_published(spark, second.daily_path)
    assert second.daily_path != first.daily_path and set(before) < set(rows(daily))
    assert D(2024, 1, 28) not in [r[1] for r in rows(daily)]
    assert rows(read_published(spark, second.monthly_path)) == rows(monthly_average(daily))
    assert rows(read_published(spark, second.yearly_path)) == rows(yearly_average(daily))
    assert publication.refresh(spark, late, D(2024, 2, 5), place, start=BACKFILL_START) == publication.last_published(spark, place)
    assert len(os.listdir(place)) == 2


def test_an_unfinished_publication_is_never_read_or_replaced(spark, scratch):
    place = os.path.join(scratch, "prices")
    daily = build_daily(quotes_df(spark, BACKFILL_QUOTES), BACKFILL_START, D(2024, 2, 1))
    done = publication.publish(spark, daily, place)
    unfinished = os.path.join(place, "v=000002", "daily")
    daily.limit(1).write.parquet(unfinished)  # a run that stopped before its averages
    assert publication.last_published(spark, place).paths == done.paths
    assert publication.publish(spark, daily, place).daily_path.endswith("v=000003/daily")
    assert spark.read.parquet(unfinished).count() == 1


def test_diff_laws(spark, scratch):
    quotes = quotes_df(spark, BACKFILL_QUOTES)
    changed = quotes.unionByName(quotes_df(spark, [("A", "2024-01-31T12:00:00", 90, 1.0), ("C", "2024-01-31T12:00:00", 91, 1.0)]))
    old, new = (read_all_tables(spark, publication.publish(spark, build_daily(q, BACKFILL_START, end), os.path.join(scratch, str(end))))
                for q, end in ((quotes, D(2024, 2, 1)), (changed, D(2024, 1, 31))))
    assert publication.published_diff(old, old).count() == 0
    there, back = publication.published_diff(old, new), publication.published_diff(new, old)
    assert {r.status for r in there.collect()} == {"added", "removed", "changed"}
    swap = {"added": "removed", "removed": "added", "changed": "changed"}
    assert sorted((*r[:3], swap[r[3]], *r[8:], *r[4:8]) for r in map(tuple, there.collect())) == rows(back)


@pytest.fixture
def tables(spark, scratch):
    data = [(i, s, ts(t), None, None, None, c, None, 1, ts("2024-02-06T00:00:00")) for s, t, i, c in BACKFILL_QUOTES]
    spark.createDataFrame(data, QUOTES).write.parquet(f"{scratch}/in/quotes.parquet")
    spark.createDataFrame([(1, "A", "2024-01-25", "9", "9", "9", "9", None)], PRICE_HISTORY).write.parquet(f"{scratch}/in/price_history.parquet")
    return f"{scratch}/in"


def test_daily_job_from_the_command_line(spark, scratch, tables, capsys):
    place = os.path.join(scratch, "out")
    assert main(["refresh", tables, "--place", place, "--as-of", "2024-02-03", "--start", "2024-01-01", "--csv"]) == 0
    said = dict(line.split(": ", 1) for line in capsys.readouterr().out.splitlines() if ": " in line)
    assert rows(read_published(spark, said["daily"]), "date")[0] == (D(2024, 1, 25),)
    for name in ("daily", "monthly", "yearly"):
        text = spark.read.option("header", "true").csv(said[f"{name} as CSV"])
        assert text.columns[:2] == ["symbol", "date"] and text.count() == spark.read.parquet(said[name]).count()
    with pytest.raises(SystemExit):
        main(["gap_report", tables, "--as-of", "2024-02-03"])


def test_publishing_into_the_input_folder_is_refused(spark, tables):
    with pytest.raises(ValueError):
        jobs.full_backfill(spark, tables, place=f"{tables}/out")


def test_closes_left_out_are_published_with_their_reason(spark, scratch, tables):
    made_up = [("X", f"2024-01-0{day}T00:00:00", day, close) for day, close in enumerate([100.0, 10000.0, 101.0, 0.0, 40.0, 100.0, 100.0], 1)]
    made_up += [("X", "2024-01-07T09:00:00", 50, -1.0)]
    data = [(i, s, ts(t), None, None, None, c, None, 1, ts("2024-02-06T00:00:00")) for s, t, i, c in made_up]
    spark.createDataFrame(data, QUOTES).write.parquet(f"{scratch}/x/quotes.parquet")
    place = os.path.join(scratch, "valid")
    got = jobs.publish_validated_prices(spark, f"{scratch}/x", as_of=D(2024, 1, 8), place=place)
    grams = 31.1034768 / 3.75
    assert [round(r.sar_24k * grams) for r in got.orderBy("date").collect()] == [100, 100, 101, 101, 101, 100, 100, 100]
    rejected = spark.read.parquet(f"{place}/v=000001/rejected")
    assert rows(rejected, "date", "close", "reason") == [
        (D(2024, 1, 2), 10000.0, "spike"), (D(2024, 1, 4), 0.0, "not_positive"), (D(2024, 1, 5), 40.0, "spike"), (D(2024, 1, 7), -1.0, "not_positive")]
    assert spark.createDataFrame([], PRICES_DDL).schema == got.schema
