import math
import random

from aurum.operators import approx
from aurum.sources.schemas import QUOTES
from helpers import D, ts


def rank_ok(value, values, q, slack=0.01):
    """True when ``value`` sits at a rank within slack * n of ceil(q * n) (ties take any rank)."""
    s = sorted(values)
    n = len(s)
    target = math.ceil(q * n)
    lo, hi = math.floor(target - slack * n), math.ceil(target + slack * n)
    ranks = [i + 1 for i, v in enumerate(s) if v == value]
    return any(lo <= r <= hi for r in ranks)


def test_quantiles_are_within_rank_bounds(spark):
    rng = random.Random(7)
    data = []
    for sym, n in (("A", 366), ("B", 1), ("C", 50)):
        for i in range(n):
            data.append((sym, D(2024, 1, 1) if n == 1 else D(2024, 1, 1).fromordinal(D(2024, 1, 1).toordinal() + i),
                         round(rng.uniform(100, 300), 2)))
    daily = spark.createDataFrame(data, "symbol string, date date, sar_24k double")
    by_symbol = {}
    for s, _, v in data:
        by_symbol.setdefault(s, []).append(v)
    for r in approx.price_quantiles(daily).collect():
        vals = [v for (s, d, v) in data if s == r.symbol and d.year == r.year]
        assert r.n_values == len(vals)
        for q, got in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            assert rank_ok(got, vals, q), (r.symbol, q, got)


def quotes(spark, data):
    return spark.createDataFrame(
        [(seq, s, ts(t), None, None, None, c, None, 1, ts("2024-06-01T00:00:00")) for seq, s, t, c in data], QUOTES)


def test_monthly_median_uses_distinct_usable_quotes(spark):
    rng = random.Random(3)
    data = [(i, "AU", f"2024-01-{1 + i % 28:02d}T{i % 24:02d}:00:00", float(rng.randint(1, 1000))) for i in range(500)]
    # Exact repeats of the first 50 quotes.
    data += [(i, "AU", f"2024-01-{1 + i % 28:02d}T{i % 24:02d}:00:00", data[i][3]) for i in range(50)]
    data += [(900, "AU", "2024-01-02T00:00:00", None), (901, "AU", "2024-01-03T00:00:00", float("nan"))]
    r = approx.monthly_median_close(quotes(spark, data), D(2000, 1, 1), D(2026, 1, 31)).collect()[0]
    vals = [c for _, _, _, c in data[:500]]
    assert r.n_quotes == 500 and r.month == D(2024, 1, 1)
    assert rank_ok(r.median_close, vals, 0.5)


def test_distinct_symbols_exact_when_small(spark):
    data = [(i, f"S{i % 37}", "2024-02-10T00:00:00", 1.0) for i in range(400)]
    data += [(1000 + i, f"T{i}", "2024-03-10T00:00:00", 1.0) for i in range(250)]
    got = {r.month: r.n_symbols for r in approx.distinct_symbols_monthly(quotes(spark, data), D(2000, 1, 1),
                                                                        D(2026, 1, 31)).collect()}
    assert got[D(2024, 2, 1)] == 37
    assert abs(got[D(2024, 3, 1)] - 250) <= 0.05 * 250


def test_heavy_hitters(spark):
    data = [(i, "HOT", "2024-01-01T00:00:00", 1.0) for i in range(3000)]
    data += [(10_000 + i, f"C{i % 100}", "2024-01-01T00:00:00", 1.0) for i in range(7000)]
    data += [(20_000, "RARE", "2024-01-01T00:00:00", None)]
    got = {r.symbol: (r.est_rows, r.share) for r in approx.heavy_hitter_symbols(quotes(spark, data)).collect()}
    total = len(data)
    assert got["HOT"][0] == 3000 and abs(got["HOT"][1] - 3000 / total) < 1e-12
    assert "RARE" not in got
    assert all(n >= 0.005 * total for n, _ in got.values())
