-- Daily prices from positive closes that are no spikes between their neighbours.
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
daily_days AS (
    SELECT symbol, CAST(unnest(generate_series(min(d), DATE '2026-01-31', INTERVAL 1 DAY)) AS DATE) AS date
    FROM kept GROUP BY symbol
),
daily AS (
    SELECT s.symbol, s.date,
           round_even((c.close / 31.1034768::DOUBLE) * 3.75::DOUBLE * 100, 0) / 100 AS sar_24k,
           round_even((c.close / 31.1034768::DOUBLE) * 3.75::DOUBLE * (22::DOUBLE / 24) * 100, 0) / 100 AS sar_22k,
           round_even((c.close / 31.1034768::DOUBLE) * 3.75::DOUBLE * (21::DOUBLE / 24) * 100, 0) / 100 AS sar_21k,
           round_even((c.close / 31.1034768::DOUBLE) * 3.75::DOUBLE * (18::DOUBLE / 24) * 100, 0) / 100 AS sar_18k
    FROM daily_days s ASOF JOIN kept c ON s.symbol = c.symbol AND s.date >= c.d
)
SELECT symbol, date, sar_24k, sar_22k, sar_21k, sar_18k FROM daily
