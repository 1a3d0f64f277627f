"""Parameter tables, tickers and prices of any size give whole and exact results."""

from aurum import jobs
from aurum.functions.parsing import parse_date_text, parse_price_text
from aurum.functions.pricing import PRICES_DDL, exact_mean_cents
from aurum.operators.approx import distinct_symbols_monthly
from aurum.operators.measures import purity_grade_prices, tax_scenarios
from helpers import D, QUOTE_DDL, rows, ts


def test_any_number_of_tax_scenarios_and_grades(spark):
    daily = spark.createDataFrame([("A", D(2024, 1, 1), 200.0, None, 1.0, 1.0)], PRICES_DDL)
    rates = spark.range(1001).selectExpr("cast(id as string) scenario", "id / 1000.0D rate")
    got = {r.scenario: (r.sar_24k, r.sar_22k) for r in tax_scenarios(daily, rates).collect()}
    assert len(got) == 1001 and got["100"] == (220.0, None)
    gram = spark.createDataFrame([("A", D(2024, 1, 1), 240.0)], "symbol string, date date, g double")
    grades = spark.range(1, 1002).selectExpr("cast(id as string) grade", "cast(id as int) karats")
    assert dict(rows(purity_grade_prices(gram, grades), "grade", "price"))["12"] == 120.0
    assert tax_scenarios(daily, rates.limit(0)).count() == 0


def test_a_fifth_ticker_is_unpivoted(spark, scratch):
    frame = spark.sql("""select 1L request_id, timestamp_ntz'2024-01-02' bar_date,
                         named_struct('auf1', 1D, 'agf1', 2D, 'ptf1', 3D, 'pdf1', cast(null as double), 'cuf1', 5D) close""")
    frame.write.parquet(f"{scratch}/basket_bars.parquet")
    assert rows(jobs.wide_close_unpivot(spark, scratch), "symbol", "close") == [("AGF1", 2.0), ("AUF1", 1.0), ("CUF1", 5.0), ("PTF1", 3.0)]


def test_means_are_exact_for_fine_and_large_values(spark):
    data = [("fine", 1.01499996), ("tie", 0.125), ("large", 2e9), ("large", 2e9 + 1), ("none", None)]
    data += [("many", 99_999.99)] * 50_000 + [("mixed", 5e6), ("mixed", 0.01), ("huge", 2e16), ("huge", 1.0), ("huge", None)]
    got = dict(rows(spark.createDataFrame(data, "g string, v double").groupBy("g").agg(exact_mean_cents("v").alias("m"))))
    assert got == {"fine": 1.01, "tie": 0.12, "large": 2e9 + 0.5, "none": None, "many": 99_999.99, "mixed": 2_500_000.0, "huge": 1e16}


def test_text_with_a_trailing_newline_is_no_date_or_price(spark):
    df = spark.createDataFrame([("2024-01-05\n", "12.5\n"), ("2024-01-05", "12.5")], "d string, p string")
    got = [tuple(r) for r in df.select(parse_date_text("d"), parse_price_text("p")).collect()]
    assert got == [(None, None), (D(2024, 1, 5), 12.5)]


def test_an_empty_symbol_counts(spark):
    quotes = spark.createDataFrame([(s, ts("2024-01-02T00:00:00"), i, 1.0) for i, s in enumerate(["", "A", "B"])], QUOTE_DDL)
    assert rows(distinct_symbols_monthly(quotes, D(2024, 1, 1), D(2024, 2, 1)), "n_symbols") == [(3,)]
