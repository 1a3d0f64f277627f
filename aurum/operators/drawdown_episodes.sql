-- Every run of days below a symbol's highest price so far, found day by day.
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
marked AS (
    SELECT *, max(price) OVER w AS peak
    FROM daily WINDOW w AS (PARTITION BY symbol ORDER BY date)
),
runs AS (
    SELECT *, count(*) FILTER (WHERE price = peak) OVER (PARTITION BY symbol ORDER BY date) AS records FROM marked
)
SELECT symbol, min(date) - 1 AS peak_date, min(peak) AS peak_price, arg_min(date, (price, date)) AS trough_date,
       min(price) AS trough_price, CASE WHEN max(date) < DATE '2026-01-31' THEN max(date) + 1 END AS recovery_date, count(*) AS n_days,
       (min(price) - min(peak)) / min(peak) AS depth
FROM runs WHERE price < peak
GROUP BY symbol, records
