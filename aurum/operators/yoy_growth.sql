-- Year-over-year change of the yearly 24 karat average, with its rank by growth.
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
),
yagg AS (
    SELECT symbol, year(date) AS y, round_even(CAST(sum(CAST(round(sar_24k * 1000000) AS HUGEINT)) AS DOUBLE) / NULLIF(count(sar_24k) * 10000, 0), 0) / 100 AS sar_24k FROM daily GROUP BY ALL
),
ybounds AS (SELECT symbol, min(y) AS lo, max(y) AS hi FROM yagg GROUP BY symbol),
years AS (SELECT symbol, CAST(unnest(range(lo, hi + 1)) AS INTEGER) AS y FROM ybounds),
yearly AS (
    SELECT ys.symbol, ys.y, yagg.sar_24k FROM years ys LEFT JOIN yagg ON ys.symbol = yagg.symbol AND ys.y = yagg.y
)
, growth AS (
    SELECT c.symbol, c.y AS year, c.sar_24k AS value, p.sar_24k AS prev_value,
           c.sar_24k - p.sar_24k AS change,
           CASE WHEN p.sar_24k <> 0 THEN (c.sar_24k - p.sar_24k) / p.sar_24k * 100 END AS pct_change
    FROM yearly c LEFT JOIN yearly p ON c.symbol = p.symbol AND p.y = c.y - 1
)
SELECT symbol, year, value, prev_value, change, pct_change,
       CASE WHEN pct_change IS NOT NULL THEN CAST(rank() OVER (PARTITION BY symbol ORDER BY pct_change DESC NULLS LAST) AS INTEGER) END AS growth_rank
FROM growth
