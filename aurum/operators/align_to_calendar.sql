-- Each spine day with its own daily close, NULL when unquoted.
WITH usable AS (
    SELECT symbol, CAST(ts AS DATE) AS d, ts, seq, close
    FROM quotes
    WHERE close IS NOT NULL AND NOT isnan(close)
      AND CAST(ts AS DATE) BETWEEN DATE '2000-01-01' AND DATE '2026-01-31'
),
closes AS (
    SELECT symbol, d, close FROM (
        SELECT symbol, d, close,
               row_number() OVER (PARTITION BY symbol, d ORDER BY ts DESC, seq DESC, close DESC) AS rn
        FROM usable
    ) WHERE rn = 1
),
firsts AS (SELECT symbol, min(d) AS first_day FROM closes GROUP BY symbol),
spine AS (
    SELECT symbol,
           CAST(unnest(generate_series(first_day, DATE '2026-01-31', INTERVAL 1 DAY)) AS DATE) AS date
    FROM firsts
),
filled AS (
    SELECT s.symbol, s.date, c.close, c.d AS source_date
    FROM spine s ASOF JOIN closes c ON s.symbol = c.symbol AND s.date >= c.d
),
gram AS (
    SELECT symbol, date, (close / 31.1034768::DOUBLE) * 3.75::DOUBLE AS g FROM filled
),
daily AS (
    SELECT symbol, date,
           round_even(g * 100, 0) / 100 AS sar_24k,
           round_even(g * (22::DOUBLE / 24) * 100, 0) / 100 AS sar_22k,
           round_even(g * (21::DOUBLE / 24) * 100, 0) / 100 AS sar_21k,
           round_even(g * (18::DOUBLE / 24) * 100, 0) / 100 AS sar_18k
    FROM gram
)
SELECT s.symbol, s.date, c.close, c.close IS NOT NULL AS is_quoted FROM spine s LEFT JOIN closes c ON s.symbol = c.symbol AND s.date = c.d
