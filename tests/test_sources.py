import contextlib
import io
import os


from aurum.functions.parsing import parse_date_text, parse_price_text
from aurum.functions.pricing import PRICES_DDL
from aurum.operators.quotes import scan_quotes, select_close, wide_close_unpivot
from aurum.plans.backfill import publish_tables
from aurum.plans.refresh import incremental_new_rows, marks_of, unread_quotes
from helpers import D, quotes_df, rows, ts


def test_date_and_price_parsing(spark):
    # Made-up cell texts as people and spreadsheets leave them.
    texts = [("2024-01-05",), (" 2024-01-05 00:00:00 ",), ("2019-02-30",), ("2024-13-01",), ("05/01/2024",),
             ("n/a",), ("",), (None,), ("2024-01-05 junk",), ("2024",)]
    df = spark.createDataFrame(texts, "t string")
    iso = [r[0] for r in df.select(parse_date_text("t")).collect()]
    assert iso == [D(2024, 1, 5), D(2024, 1, 5)] + [None] * 8
    extra = [r[0] for r in df.select(parse_date_text("t", ("dd/MM/yyyy",))).collect()]
    assert extra[4] == D(2024, 1, 5) and extra[2] is None
    prices = spark.createDataFrame([(" 12.5 ",), ("-3",), ("1d",), ("NaN",), ("--",), ("1.2345",), ("1.",), (None,)],
                                   "t string")
    assert [r[0] for r in prices.select(parse_price_text("t")).collect()] == [12.5, -3.0, None, None, None, 1.2345,
                                                                              None, None]


def test_scan_window_is_half_open_and_pushed_down(spark):
    q = quotes_df(spark, [("AUF1", "2019-12-31T23:59:59", 1, 1.0), ("AUF1", "2020-01-01T00:00:00", 2, None),
                          ("AGF1", "2020-12-31T23:00:00", 3, float("nan")), ("AUF1", "2021-01-01T00:00:00", 4, 1.0),
                          ("XXX", "2020-06-01T00:00:00", 5, 1.0)])
    got = scan_quotes(q, ["AUF1", "AGF1"], D(2020, 1, 1), D(2021, 1, 1))
    assert sorted(r.seq for r in got.collect()) == [2, 3]


def test_select_close_flat_and_wide(spark):
    wide = spark.createDataFrame([(ts("2024-01-02T00:00:00"), (1.0, None))],
                                 "Date timestamp_ntz, Close struct<a: double, b: double>")
    assert rows(select_close(wide, "Close", "Date")) == [("A", D(2024, 1, 2), 1.0), ("B", D(2024, 1, 2), None)]
    flat = spark.createDataFrame([(ts("2024-01-02T00:00:00"), 5.0)], "Date timestamp_ntz, Close double")
    assert rows(select_close(flat, "Close", "Date", symbol="GC")) == [("GC", D(2024, 1, 2), 5.0)]
    bars = spark.createDataFrame([(1, ts("2024-01-02T00:00:00"), (1.0, None, 3.0, None)), (2, ts("2024-01-03T00:00:00"), None)],
                                 "request_id bigint, bar_date timestamp_ntz, close struct<auf1: double, agf1: double, ptf1: double, pdf1: double>")
    assert rows(wide_close_unpivot(bars)) == [(1, "AUF1", D(2024, 1, 2), 1.0), (1, "PTF1", D(2024, 1, 2), 3.0)]


def test_refresh_reads_only_lagging_symbols_further_back(spark):
    day, old = "2024-01-11T00:00:00", "2001-05-05T00:00:00"
    current = ["A", "B", "C", "D"]
    quotes = quotes_df(spark, [(s, t, i, 10.0) for i, (s, t) in enumerate(
        [(s, t) for s in [*current, "N", None] for t in (old, day)])])
    stored = spark.createDataFrame([(s, D(2024, 1, 10), 1.0, 1.0, 1.0, 1.0) for s in current], PRICES_DDL)
    read = {(r.symbol, r.ts.year) for r in unread_quotes(quotes, marks_of(stored), D(2000, 1, 1)).collect()}
    # N and the quotes without a symbol have no stored rows; the others were refreshed the day before.
    assert read == {(s, 2024) for s in current} | {(s, y) for s in ("N", None) for y in (2001, 2024)}
    for named in (0, 1, 1000):
        needed = unread_quotes(quotes, marks_of(stored), D(2000, 1, 1), named)
        assert needed.exceptAll(quotes).isEmpty() and needed.where("symbol = 'N' OR symbol IS NULL").count() == 4
    pruned = incremental_new_rows(stored, quotes, D(2024, 1, 31), D(2000, 1, 1), prune_scan=True)
    full = incremental_new_rows(stored, quotes, D(2024, 1, 31), D(2000, 1, 1))
    assert pruned.exceptAll(full).isEmpty() and full.exceptAll(pruned).isEmpty()


def test_refresh_filter_reaches_the_scan(spark, scratch):
    quotes_df(spark, [(s, "2024-01-11T00:00:00", i, 10.0) for i, s in enumerate("ABCN")]).write.parquet(f"{scratch}/quotes")
    stored = spark.createDataFrame([(s, D(2024, 1, 10), 1.0, 1.0, 1.0, 1.0) for s in "ABC"], PRICES_DDL)
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        unread_quotes(spark.read.parquet(f"{scratch}/quotes"), marks_of(stored)).explain("formatted")
    assert "Or(GreaterThanOrEqual(ts,2024-01-11T00:00),EqualTo(symbol,N))" in plan.getvalue()


def test_pruned_refresh_adds_the_same_rows(spark):
    stored = spark.createDataFrame([("A", D(2024, 1, 10), 1.0, 1.0, 1.0, 1.0), ("B", D(2024, 1, 20), 1.0, 1.0, 1.0, 1.0)],
                                   PRICES_DDL)
    marked = quotes_df(spark, [("A", "2024-01-05T00:00:00", 1, 2000.0), ("A", "2024-01-12T00:00:00", 2, 2001.0),
                               ("B", "2024-01-25T00:00:00", 3, 30.0)])
    unmarked = marked.unionByName(quotes_df(spark, [("C", "2023-06-01T00:00:00", 4, 5.0)]))
    for q in (marked, unmarked):
        pruned = incremental_new_rows(stored, q, D(2024, 1, 31), D(2000, 1, 1), prune_scan=True)
        full = incremental_new_rows(stored, q, D(2024, 1, 31), D(2000, 1, 1))
        assert rows(pruned) == rows(full)



def test_publish_csv_beside_parquet(spark, scratch):
    daily = spark.createDataFrame([("A", D(2024, 1, 1), 1.0, 1.0, 1.0, 1.0)], PRICES_DDL)
    out = os.path.join(scratch, "pub")
    published = publish_tables(spark, daily, out, fmt="csv")
    assert published.daily_rows == 1
    csv = spark.read.option("header", "true").csv(published.daily_path + "_csv")
    assert csv.columns == ["symbol", "date", "sar_24k", "sar_22k", "sar_21k", "sar_18k"]
    assert spark.read.parquet(published.yearly_path).count() == 1
