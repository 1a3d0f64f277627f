
from aurum.functions.pricing import round_cents
from aurum.operators.rollups import monthly_average, yearly_average
from aurum.plans.backfill import build_daily
from helpers import BACKFILL_AS_OF, BACKFILL_QUOTES, BACKFILL_START, D, quotes_df, rows


def test_round_cents_matches_numpy_rule(spark):
    df = spark.createDataFrame([(x,) for x in (0.125, 0.545, 0.575, 1.015, 8.345)], "x double")
    got = [r[0] for r in df.select(round_cents("x")).collect()]
    assert got == [0.12, 0.55, 0.57, 1.01, 8.35]


def test_karats_derive_from_unrounded_price(spark):
    q = quotes_df(spark, [("X", "2024-01-02T00:00:00", 1, 2009.00)])
    d = build_daily(q, D(2024, 1, 2), D(2024, 1, 2)).collect()[0]
    assert (d.sar_24k, d.sar_22k) == (242.22, 222.03)


def test_backfill_daily_rows(spark):
    daily = build_daily(quotes_df(spark, BACKFILL_QUOTES), BACKFILL_START, BACKFILL_AS_OF)
    got = rows(daily)
    assert len(got) == 12
    expect = {}
    for day, p in [((1, 26), (241.13, 221.04, 210.99, 180.85)), ((1, 27), None), ((1, 28), None),
                   ((1, 29), (244.75, 224.35, 214.15, 183.56)), ((1, 30), None),
                   ((1, 31), (247.22, 226.62, 216.32, 185.41)), ((2, 1), None),
                   ((2, 2), (245.98, 225.48, 215.24, 184.49)), ((2, 3), None), ((2, 4), None)]:
        expect[D(2024, *day)] = p or expect[max(expect)]
    want = [("A", d, *p) for d, p in sorted(expect.items())]
    want += [("B", D(2024, 2, 3), 3.75, 3.44, 3.28, 2.81), ("B", D(2024, 2, 4), 3.75, 3.44, 3.28, 2.81)]
    assert got == sorted(want)


def test_backfill_rollups(spark):
    daily = build_daily(quotes_df(spark, BACKFILL_QUOTES), BACKFILL_START, BACKFILL_AS_OF)
    assert rows(monthly_average(daily)) == [
        ("A", D(2024, 1, 31), 243.35, 223.07, 212.93, 182.51),
        ("A", D(2024, 2, 29), 246.29, 225.76, 215.51, 184.72),
        ("B", D(2024, 2, 29), 3.75, 3.44, 3.28, 2.81),
    ]
    assert rows(yearly_average(daily)) == [
        ("A", D(2024, 12, 31), 244.53, 224.15, 213.96, 183.40),
        ("B", D(2024, 12, 31), 3.75, 3.44, 3.28, 2.81),
    ]


def test_empty_periods_and_partial_rows(spark):
    daily = spark.createDataFrame(
        [("S", D(2023, 11, 15), 100.00, 92.00), ("S", D(2023, 11, 30), None, 90.00),
         ("S", D(2024, 2, 10), 110.00, None)],
        "symbol string, date date, sar_24k double, sar_22k double")
    cols = ["sar_24k", "sar_22k"]
    assert rows(monthly_average(daily, cols)) == [
        ("S", D(2023, 11, 30), 100.00, 91.00), ("S", D(2023, 12, 31), None, None),
        ("S", D(2024, 1, 31), None, None), ("S", D(2024, 2, 29), 110.00, None)]
    assert rows(yearly_average(daily, cols)) == [
        ("S", D(2023, 12, 31), 100.00, 91.00), ("S", D(2024, 12, 31), 110.00, None)]


def test_exact_mean_ties_to_even(spark):
    daily = spark.createDataFrame(
        [("S", D(2024, 1, 1), 225.76), ("S", D(2024, 1, 2), 225.77),
         ("T", D(2024, 1, 1), 100.0), ("T", D(2024, 1, 2), 110.0),
         ("U", D(2024, 1, 1), 0.01), ("U", D(2024, 1, 2), 0.02),
         ("V", D(2024, 1, 1), -0.01), ("V", D(2024, 1, 2), -0.02)],
        "symbol string, date date, sar_24k double")
    got = dict((s, v) for s, _, v in rows(monthly_average(daily, ["sar_24k"])))
    assert got == {"S": 225.76, "T": 105.0, "U": 0.02, "V": -0.02}


def test_years_summed_from_months_equal_years_from_days(spark):
    from aurum.operators.rollups import monthly_and_yearly

    daily = build_daily(quotes_df(spark, BACKFILL_QUOTES), BACKFILL_START, BACKFILL_AS_OF)
    monthly, yearly = monthly_and_yearly(daily)
    assert rows(monthly) == rows(monthly_average(daily))
    assert rows(yearly) == rows(yearly_average(daily))


def test_rollups_from_segments_equal_rollups_of_days(spark):
    from aurum.operators.calendar import quoted_closes
    from aurum.plans.backfill import rollups_from_closes

    quotes = quotes_df(spark, BACKFILL_QUOTES + [("C", "2023-11-20T00:00:00", 30, 3100.0),
                                                 ("C", "2024-01-15T00:00:00", 31, 2999.99)])
    start = D(2023, 1, 1)
    daily = build_daily(quotes, start, BACKFILL_AS_OF)
    monthly, yearly = rollups_from_closes(quoted_closes(quotes, start, BACKFILL_AS_OF), BACKFILL_AS_OF)
    assert rows(monthly) == rows(monthly_average(daily))
    assert rows(yearly) == rows(yearly_average(daily))
