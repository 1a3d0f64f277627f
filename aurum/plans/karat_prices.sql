-- Karat prices of each quoted daily close from 2000-01-01 through 2026-01-31, no filling.
WITH usable AS (
    SELECT symbol, CAST(ts AS DATE) AS d, ts, seq, close FROM quotes
    WHERE close IS NOT NULL AND NOT isnan(close)
      AND CAST(ts AS DATE) BETWEEN DATE '2000-01-01' AND DATE '2026-01-31'
),
closes AS (
    SELECT symbol, d, close FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol, d ORDER BY ts DESC, seq DESC, close DESC) AS rn FROM usable
    ) WHERE rn = 1
),
gram AS (SELECT symbol, d AS date, (close / 31.1034768::DOUBLE) * 3.75::DOUBLE AS g FROM closes)
SELECT symbol, date,
       round_even(g * 100, 0) / 100 AS sar_24k,
       round_even(g * (22::DOUBLE / 24) * 100, 0) / 100 AS sar_22k,
       round_even(g * (21::DOUBLE / 24) * 100, 0) / 100 AS sar_21k,
       round_even(g * (18::DOUBLE / 24) * 100, 0) / 100 AS sar_18k
FROM gram
