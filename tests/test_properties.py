"""Properties on random made-up series: exact means, fill equivalence, order independence."""

import datetime as dt
from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from aurum.functions.pricing import exact_mean_cents
from aurum.operators.calendar import fill_forward
from aurum.plans.backfill import build_daily
from helpers import D, quotes_df, rows

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


def half_even_cents(values):
    mean = Fraction(sum(Fraction(v).limit_denominator(10 ** 6) for v in values), len(values)) * 100
    floor = mean.numerator // mean.denominator
    rest = mean - floor
    if rest > Fraction(1, 2) or (rest == Fraction(1, 2) and floor % 2 == 1):
        floor += 1
    return floor / 100


prices = st.lists(st.integers(min_value=-10 ** 7, max_value=10 ** 8).map(lambda c: c / 100), min_size=1, max_size=40)
fine = st.lists(st.integers(min_value=0, max_value=10 ** 9).map(lambda c: c / 10 ** 4), min_size=1, max_size=40)


@SETTINGS
@given(groups=st.lists(st.one_of(prices, fine), min_size=1, max_size=6))
def test_exact_mean_equals_rational_rounding(spark, groups):
    data = [(i, v) for i, g in enumerate(groups) for v in g]
    df = spark.createDataFrame(data, "g int, v double")
    got = dict(rows(df.groupBy("g").agg(exact_mean_cents("v").alias("m"))))
    assert got == {i: half_even_cents(g) for i, g in enumerate(groups)}


days = st.lists(st.tuples(st.integers(min_value=0, max_value=60), st.integers(min_value=1, max_value=99)),
                min_size=1, max_size=25)


@SETTINGS
@given(a=days, b=days, end_offset=st.integers(min_value=0, max_value=70))
def test_fused_fill_equals_spine_and_last_value(spark, a, b, end_offset):
    start = D(2024, 1, 1)
    end = start + dt.timedelta(days=end_offset)
    closes = {}
    for sym, series in (("A", a), ("B", b)):
        for off, v in series:
            if off <= end_offset:
                closes[(sym, start + dt.timedelta(days=off))] = float(v)
    df = spark.createDataFrame([(s, d, v) for (s, d), v in closes.items()], "symbol string, date date, close double")
    got = rows(fill_forward(df, end), "symbol", "date", "close") if closes else []
    want = []
    for sym in ("A", "B"):
        mine = sorted((d, v) for (s, d), v in closes.items() if s == sym)
        if not mine:
            continue
        day, last = mine[0][0], None
        lookup = dict(mine)
        while day <= end:
            last = lookup.get(day, last)
            want.append((sym, day, last))
            day += dt.timedelta(days=1)
    assert got == sorted(want)


@SETTINGS
@given(data=st.lists(st.tuples(st.sampled_from(["A", "B", "C"]), st.integers(min_value=0, max_value=30),
                               st.integers(min_value=0, max_value=23), st.integers(min_value=1, max_value=5000)),
                     min_size=1, max_size=40), parts=st.integers(min_value=1, max_value=7))
def test_backfill_ignores_input_order_and_partitioning(spark, data, parts):
    quotes = [(s, f"2024-03-{1 + d:02d}T{h:02d}:00:00", i, float(c)) for i, (s, d, h, c) in enumerate(data)]
    one = rows(build_daily(quotes_df(spark, quotes), D(2024, 3, 1), D(2024, 4, 5)))
    shuffled = quotes_df(spark, list(reversed(quotes)) + quotes[: len(quotes) // 2]).repartition(parts)
    assert rows(build_daily(shuffled, D(2024, 3, 1), D(2024, 4, 5))) == one


@SETTINGS
@given(data=st.lists(st.tuples(st.sampled_from(["A", "B"]), st.integers(min_value=0, max_value=500),
                               st.integers(min_value=-10 ** 6, max_value=10 ** 7)), min_size=1, max_size=30),
       end_offset=st.integers(min_value=0, max_value=600))
def test_segment_rollups_equal_daily_rollups(spark, data, end_offset):
    from aurum.operators.rollups import monthly_average, yearly_average
    from aurum.plans.backfill import price_rows, rollups_from_closes

    start = D(2023, 12, 1)
    end = start + dt.timedelta(days=end_offset)
    closes = {}
    for sym, off, cents in data:
        if off <= end_offset:
            closes[(sym, start + dt.timedelta(days=off))] = cents / 100
    if not closes:
        return
    df = spark.createDataFrame([(s, d, v) for (s, d), v in closes.items()], "symbol string, date date, close double")
    daily = price_rows(fill_forward(df, end))
    monthly, yearly = rollups_from_closes(df, end)
    assert rows(monthly) == rows(monthly_average(daily))
    assert rows(yearly) == rows(yearly_average(daily))


refresh_quotes = st.lists(st.tuples(st.sampled_from(["A", "B"]), st.integers(min_value=0, max_value=40),
                                    st.integers(min_value=1, max_value=9000)), min_size=1, max_size=25)


@SETTINGS
@given(data=refresh_quotes, cuts=st.lists(st.integers(min_value=0, max_value=45), min_size=1, max_size=4))
def test_carry_in_refreshes_equal_one_backfill(spark, data, cuts):
    from aurum.functions.pricing import PRICES_DDL
    from aurum.plans.refresh import incremental_new_rows

    start = D(2024, 5, 1)
    quotes = quotes_df(spark, [(s, f"{start + dt.timedelta(days=d)}T12:00:00", i, float(c))
                               for i, (s, d, c) in enumerate(data)])
    stored = spark.createDataFrame([], PRICES_DDL)
    as_ofs = sorted(start + dt.timedelta(days=c) for c in cuts)
    for as_of in as_ofs:
        added = rows(incremental_new_rows(stored, quotes, as_of, start, carry_in=True))
        stored = spark.createDataFrame(rows(stored) + added, PRICES_DDL)
        rerun = incremental_new_rows(stored, quotes, as_of, start, carry_in=True)
        assert rerun.count() == 0
    assert rows(stored) == rows(build_daily(quotes, start, as_ofs[-1]))
