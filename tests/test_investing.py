"""Falls from record prices, returns of monthly savings and prices per metal, on small made-up prices."""

import pytest

from aurum.operators.composite import composite_prices
from aurum.operators.investing import drawdown_episodes, savings_plan_returns
from helpers import D, rows

SEGMENTS = "symbol STRING, date DATE, until DATE, sar_24k DOUBLE"


def test_falls_end_with_the_next_record(spark):
    days = [("A", D(2024, 1, i), D(2024, 1, i), p) for i, p in enumerate((100.0, 100.0, 90.0, 95.0, 100.0), 1)]
    # B is carried over four days, falls twice to the same price and has not recovered.
    days += [("B", D(2024, 1, 1), D(2024, 1, 1), 10.0), ("B", D(2024, 1, 2), D(2024, 1, 4), 5.0), ("B", D(2024, 1, 5), D(2024, 1, 5), 5.0)]
    got = rows(drawdown_episodes(spark.createDataFrame(days, SEGMENTS), D(2024, 1, 5)))
    assert got == [("A", D(2024, 1, 2), 100.0, D(2024, 1, 3), 90.0, D(2024, 1, 5), 2, -0.1),
                   ("B", D(2024, 1, 1), 10.0, D(2024, 1, 2), 5.0, None, 4, -0.5)]


def test_constant_prices_return_what_was_paid(spark):
    got = savings_plan_returns(spark.createDataFrame([("A", D(2022, 11, 15), D(2024, 1, 31), 250.0)], SEGMENTS), D(2024, 1, 31))
    assert rows(got, "start_year", "n_payments", "paid_sar") == [(2022, 14, 1400.0), (2023, 13, 1300.0), (2024, 1, 100.0)]
    for r in got.collect():
        assert r.value_sar == pytest.approx(r.paid_sar) and r.yearly_factor == pytest.approx(1.0)


@pytest.mark.parametrize("last", [0.01, 3.0, 90.0, 1e7])
def test_yearly_factor_solves_its_equation(spark, last):
    end = D(2024, 1, 31)
    prices = [("A", D(2000, 1, 1), D(2010, 6, 1), 40.0), ("A", D(2010, 6, 2), D(2024, 1, 15), 75.0), ("A", D(2024, 1, 16), end, last)]
    got = savings_plan_returns(spark.createDataFrame(prices, SEGMENTS), end).collect()
    assert len(got) == 25
    for r in got:
        bought = [D(y, m, 1) for y in range(r.start_year, 2025) for m in range(1, 13) if D(y, m, 1) <= end]
        assert r.n_payments == len(bought)
        assert sum(100 * r.yearly_factor ** ((end - d).days / 365) for d in bought) == pytest.approx(r.value_sar, rel=1e-9)


def test_days_without_a_price_are_no_purchases(spark):
    prices = [("A", D(2024, 1, 1), D(2024, 1, 20), 0.0), ("A", D(2024, 1, 21), D(2024, 2, 1), 5.0), ("Z", D(2024, 1, 1), D(2024, 1, 1), 5.0),
              ("Z", D(2024, 1, 2), D(2024, 2, 1), 0.0)]
    got = savings_plan_returns(spark.createDataFrame(prices, SEGMENTS), D(2024, 2, 1))
    # A's only payment is made on the last day, so any growth explains it; Z has become worthless.
    assert rows(got, "symbol", "n_payments", "value_sar", "yearly_factor") == [("A", 1, 100.0, None), ("Z", 1, 0.0, None)]


def test_metal_price_is_the_median_of_its_listings(spark):
    closes = spark.createDataFrame([("A", D(2024, 1, 1), 311.034768), ("B", D(2024, 1, 1), 933.104304), ("C", D(2024, 1, 1), 622.069536),
                                    ("A", D(2024, 1, 3), 311.034768), ("B", D(2024, 1, 3), 933.104304), ("S", D(2024, 1, 3), 31.1034768)],
                                   "symbol STRING, date DATE, close DOUBLE")
    listed = spark.createDataFrame([("A", "gold"), ("B", " Gold "), ("C", "GOLD"), ("S", "silver")], "symbol STRING, commodity STRING")
    got = composite_prices(closes, listed, D(2024, 1, 4))
    assert rows(got, "commodity", "date", "sar_24k", "n_symbols") == [
        ("gold", D(2024, 1, 1), 75.0, 3), ("gold", D(2024, 1, 2), 75.0, 0), ("gold", D(2024, 1, 3), 75.0, 2), ("gold", D(2024, 1, 4), 75.0, 0),
        ("silver", D(2024, 1, 3), 3.75, 1), ("silver", D(2024, 1, 4), 3.75, 0)]
