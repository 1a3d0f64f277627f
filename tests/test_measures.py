from aurum.functions.pricing import PRICES_DDL
from aurum.operators import measures
from aurum.operators.calendar import interpolate_closes
from aurum.operators.quality import detect_jumps
from aurum.operators.quotes import daily_close
from aurum.operators.rollups import yearly_average
from aurum.plans.backfill import build_daily
from helpers import BACKFILL_AS_OF, BACKFILL_QUOTES, BACKFILL_START, D, quotes_df, rows


def backfill(spark):
    return build_daily(quotes_df(spark, BACKFILL_QUOTES), BACKFILL_START, BACKFILL_AS_OF)


def test_daily_close_takes_last_usable_quote(spark):
    q = quotes_df(spark, [("X", "2024-01-02T09:00:00", 1, 10.0), ("X", "2024-01-02T16:00:00", 2, 12.0),
                          ("X", "2024-01-02T17:00:00", 3, None), ("X", "2024-01-02T16:00:00", 2, 12.0),
                          ("X", "2024-01-03T10:00:00", 5, 1.0), ("X", "2024-01-03T10:00:00", 4, 3.0)])
    got = rows(daily_close(q), "date", "close", "n_quotes")
    assert got == [(D(2024, 1, 2), 12.0, 2), (D(2024, 1, 3), 1.0, 2)]


def test_interpolation_between_quotes(spark):
    closes = spark.createDataFrame([("A", D(2024, 1, 26), 2000.0), ("A", D(2024, 1, 29), 2030.0)],
                                   "symbol string, date date, close double")
    got = rows(interpolate_closes(closes, D(2024, 1, 31)), "date", "close")
    assert got == [(D(2024, 1, 26), 2000.0), (D(2024, 1, 27), 2010.0), (D(2024, 1, 28), 2020.0),
                   (D(2024, 1, 29), 2030.0), (D(2024, 1, 30), 2030.0), (D(2024, 1, 31), 2030.0)]


def test_jumps(spark):
    closes = spark.createDataFrame([("J", D(2024, 1, d), v) for d, v in ((1, 100.0), (2, 104.0), (3, 130.0),
                                                                           (4, 129.0))] + [("Z", D(2024, 1, 1), 0.0),
                                                                                           ("Z", D(2024, 1, 2), 5.0)],
                                   "symbol string, date date, close double")
    flags = {(r.symbol, r.date): (r.is_jump, r.change) for r in detect_jumps(closes, 0.10).collect()}
    assert [k for k, (j, _) in flags.items() if j] == [("J", D(2024, 1, 3))]
    assert flags[("Z", D(2024, 1, 2))] == (False, None)


def test_currency_view(spark):
    daily = spark.createDataFrame([("S", D(2024, 1, 1), 3.75, None, 7.5, 0.0)], PRICES_DDL)
    got = rows(measures.currency_view(daily))
    assert got == [("S", D(2024, 1, 1), "SAR", 3.75, None, 7.5, 0.0), ("S", D(2024, 1, 1), "USD", 1.0, None, 2.0, 0.0)]


def test_yoy_growth(spark):
    yearly = spark.createDataFrame([("S", D(2020, 12, 31), 200.0), ("S", D(2021, 12, 31), 250.0),
                                    ("S", D(2022, 12, 31), None), ("S", D(2023, 12, 31), 300.0)],
                                   "symbol string, date date, sar_24k double")
    got = {r.year: (r.prev_value, r.change, r.pct_change, r.growth_rank) for r in measures.yoy_growth(yearly).collect()}
    assert got[2020] == (None, None, None, None)
    assert got[2021] == (200.0, 50.0, 25.0, 1)
    assert got[2023] == (None, None, None, None)


def test_price_kpis(spark):
    k = {r.symbol: r for r in measures.price_kpis(backfill(spark)).collect()}["A"]
    assert (k.first_price, k.min_price, k.latest_price, k.max_price, k.mean_price, k.growth_pct) == (
        241.13, 241.13, 245.98, 247.22, 244.53, 2.01)


def test_karat_comparison(spark):
    got = rows(measures.karat_comparison(backfill(spark).where("symbol = 'B' AND date = '2024-02-03'")),
               "karat", "gap_to_24k")
    assert got == [(18, 0.94), (21, 0.47), (22, 0.31), (24, 0.0)]


def test_tax_scenarios(spark):
    daily = spark.createDataFrame([("S", D(2024, 1, 1), 200.0, None, 100.0, 1.0)], PRICES_DDL)
    rates = spark.createDataFrame([("none", 0.0), ("vat", 0.10), ("undecided", None)], "scenario string, rate double")
    got = rows(measures.tax_scenarios(daily, rates), "scenario", "sar_24k", "sar_22k", "sar_21k")
    assert got == [("none", 200.0, None, 100.0), ("undecided", None, None, None), ("vat", 220.0, None, 110.0)]


def test_purity_grades_match_fixed_karats(spark):
    from pyspark.sql import functions as F

    from aurum.functions.pricing import gram_price
    from aurum.operators.calendar import fill_forward, quoted_closes

    q = quotes_df(spark, BACKFILL_QUOTES)
    gram = fill_forward(quoted_closes(q, BACKFILL_START, BACKFILL_AS_OF), BACKFILL_AS_OF).select(
        "symbol", "date", gram_price(F.col("close")).alias("g"))
    grades = spark.createDataFrame([("24K", 24), ("22K", 22), ("21K", 21), ("18K", 18), ("9K", 9)],
                                   "grade string, karats int")
    by_grade = {(r.symbol, r.date, r.grade): r.price for r in measures.purity_grade_prices(gram, grades).collect()}
    for r in backfill(spark).collect():
        for k in (24, 22, 21, 18):
            assert by_grade[(r.symbol, r.date, f"{k}K")] == r[f"sar_{k}k"]


def test_trend_view(spark):
    t = {(r.symbol, r.date): r for r in measures.trend_view(backfill(spark)).collect()}[("A", D(2024, 1, 31))]
    assert (t.month_avg, t.year_avg, t.ytd_avg, t.year, t.month) == (243.35, 244.53, 243.35, 2024, 1)


def test_yearly_from_daily_not_monthly(spark):
    assert rows(yearly_average(backfill(spark)), "symbol", "sar_24k")[0] == ("A", 244.53)
