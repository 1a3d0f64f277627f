import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from aurum.functions.pricing import PRICES_DDL
from aurum.operators.calendar import fill_forward, quoted_closes
from aurum.operators.forecast import price_forecast
from aurum.sources.tables import read_table
from helpers import D


def series(symbol, start, prices):
    return [(symbol, start + dt.timedelta(days=i), float(p), None, None, None) for i, p in enumerate(prices)]


def test_starts_at_the_last_price_and_follows_the_trend_slowly(spark):
    prices = [round(200 * math.exp(0.001 * i), 2) for i in range(400)]
    daily = spark.createDataFrame(series("G", D(2025, 1, 1), prices), PRICES_DDL)
    got = {r.horizon: r.sar_24k for r in price_forecast(daily, D(2025, 1, 1) + dt.timedelta(days=399)).collect()}
    assert sorted(got) == list(range(1, 31))
    assert prices[-1] <= got[1] <= got[30] < prices[-1] * 1.03


def test_wrong_quotes_neither_start_nor_bend_a_forecast(spark):
    clean = [100 + i % 3 for i in range(100)]
    wrong = list(clean)
    wrong[50], wrong[99] = clean[50] * 100, clean[99] / 100  # made-up slips of the decimal point
    rows = series("clean", D(2025, 1, 1), clean) + series("wrong", D(2025, 1, 1), wrong)
    got = price_forecast(spark.createDataFrame(rows, PRICES_DDL), D(2025, 4, 10)).groupBy("symbol").agg(F.avg("sar_24k")).collect()
    assert all(abs(mean - 101) < 1.5 for _, mean in got) and len(got) == 2


def test_flat_thin_and_old_series(spark):
    rows = (series("flat", D(2025, 1, 1), [100] * 10) + series("one", D(2025, 1, 10), [100])
            + series("old", D(2001, 1, 1), [100, 100]) + series("none", D(2025, 1, 1), [-1, 0]))
    got = price_forecast(spark.createDataFrame(rows, PRICES_DDL), D(2025, 1, 10), horizon_days=3).collect()
    assert {r.symbol for r in got} == {"flat", "one", "old"}
    assert all(r.sar_24k == 100.0 and r.sar_18k == 75.0 for r in got)


@pytest.mark.parametrize("cut", [D(2018, 3, 31), D(2022, 12, 31), D(2024, 6, 30), D(2025, 12, 31)])
def test_no_worse_than_repeating_the_last_price(spark, data_dir, cut):
    quotes = read_table(spark, os.path.join(data_dir, "sf0.01"), "quotes")
    end = cut + dt.timedelta(days=30)
    daily = fill_forward(quoted_closes(quotes, D(2000, 1, 1), end), end).select(
        "symbol", "date", F.col("close").alias("sar_24k")).where("sar_24k > 0").cache()
    later = daily.where(F.col("date") > F.lit(cut)).withColumnRenamed("sar_24k", "real")
    last = daily.where(F.col("date") == F.lit(cut)).select("symbol", F.col("sar_24k").alias("last"))
    both = price_forecast(daily, cut).join(later, ["symbol", "date"]).join(last, "symbol")
    ours, repeated = both.agg(*[F.median(F.abs(F.col(c) / F.col("real") - 1)) for c in ("sar_24k", "last")]).first()
    assert ours <= repeated + 0.0002  # a cent or two of rounding


def test_backtest_sees_nothing_later_than_its_cut(spark):
    from aurum.plans.backtest import price_forecast_backtest
    from aurum.sources.schemas import PRICE_HISTORY
    from helpers import quotes_df

    def made_up(later):
        quotes = [("A", f"2024-01-{d:02}T00:00:00", d, 2000.0 + d) for d in range(1, 21)]
        quotes += [("A", "2024-01-25T00:00:00", 30, later), ("zero", "2024-01-02T00:00:00", 40, 0.0), ("zero", "2024-01-22T00:00:00", 41, 50.0),
                   ("new", "2024-01-22T00:00:00", 42, 50.0), ("gone", "2024-01-02T00:00:00", 43, 50.0), ("A", "2024-03-25T00:00:00", 44, 1.0)]
        stored = spark.createDataFrame([(1, "A", "2024-01-23", "1", "1", "1", "1", None)], PRICE_HISTORY)
        found = price_forecast_backtest(spark, quotes_df(spark, quotes), stored, [D(2024, 1, 20), D(2024, 1, 21)], D(2000, 1, 1))
        return {(r.cut.day, r.symbol): r for r in found.collect()}

    one, other = made_up(2000.0), made_up(4000.0)
    assert set(one) == {(20, "A"), (20, "zero"), (21, "A"), (21, "zero")}
    assert one[20, "A"].n_days == 1 and one[20, "zero"].forecast_error == one[20, "zero"].last_price_error == 1.0
    assert abs(one[20, "A"].last_price_error - 20 / 2000) < 1e-3
    # The forecasts are the same; only the price that they are held against differs.
    forecasts = [(1 + sign * r[20, "A"].forecast_error) * price for r, price, sign in ((one, 2000.0, 1), (other, 4000.0, -1))]
    assert abs(forecasts[0] - forecasts[1]) < 0.5


def test_backtest_is_about_as_good_as_the_last_price(spark, data_dir):
    from aurum import jobs

    found = jobs.price_forecast_backtest(spark, os.path.join(data_dir, "sf0.01"))
    n, nulls, ours, repeated = found.agg(F.count("cut"), F.count_if(F.col("forecast_error").isNull()), F.median("forecast_error"), F.median("last_price_error")).first()
    assert n > 50 and nulls == 0 and ours <= 1.05 * repeated
