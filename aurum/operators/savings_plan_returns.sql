-- Monthly purchases for 100 SAR; the yearly factor by halving an interval of its logarithm.
WITH closes AS (
    SELECT symbol, CAST(ts AS DATE) AS d, arg_max(close, (ts, seq, close)) AS close
    FROM quotes
    WHERE close IS NOT NULL AND NOT isnan(close) AND close > 0
      AND CAST(ts AS DATE) BETWEEN DATE '2000-01-01' AND DATE '2026-01-31'
    GROUP BY ALL
),
neighbours AS (
    SELECT *, lag(close) OVER days AS before, lead(close) OVER days AS after
    FROM closes WINDOW days AS (PARTITION BY symbol ORDER BY d)
),
kept AS (
    SELECT symbol, d, close FROM neighbours
    WHERE before IS NULL OR after IS NULL
       OR NOT ((close > 2 * before AND close > 2 * after) OR (close < before / 2 AND close < after / 2))
),
spine AS (
    SELECT symbol, CAST(unnest(generate_series(min(d), DATE '2026-01-31', INTERVAL 1 DAY)) AS DATE) AS date
    FROM kept GROUP BY symbol
),
daily AS (
    SELECT s.symbol, s.date, round_even((c.close / 31.1034768::DOUBLE) * 3.75::DOUBLE * 100, 0) / 100 AS price
    FROM spine s ASOF JOIN kept c ON s.symbol = c.symbol AND s.date >= c.d
),
purchases AS (
    SELECT symbol, date, price, date_diff('day', date, DATE '2026-01-31') / 365::DOUBLE AS t
    FROM daily WHERE day(date) = 1 AND price > 0
),
starts AS (SELECT DISTINCT symbol, CAST(year(date) AS INTEGER) AS start_year FROM purchases),
plans AS (
    SELECT s.symbol, s.start_year, count(*) AS n, sum(100 / p.price) AS grams, list(p.t) AS ts
    FROM starts s JOIN purchases p ON s.symbol = p.symbol AND year(p.date) >= s.start_year
    GROUP BY ALL
),
valued AS (
    SELECT p.*, p.grams * d.price AS value FROM plans p JOIN daily d ON p.symbol = d.symbol AND d.date = DATE '2026-01-31'
)
SELECT symbol, start_year, n AS n_payments, 100::DOUBLE * n AS paid_sar, grams, value AS value_sar,
       CASE WHEN value > 0 THEN exp(list_reduce(
           list_transform(range(80), lambda i: [-60::DOUBLE, 60::DOUBLE]),
           lambda a, b: CASE WHEN list_sum(list_transform(ts, lambda t: 100 * exp((a[1] + a[2]) / 2 * t))) > value
                             THEN [a[1], (a[1] + a[2]) / 2] ELSE [(a[1] + a[2]) / 2, a[2]] END)[1]) END AS yearly_factor
FROM valued
