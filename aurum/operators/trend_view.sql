-- Each backfilled day's 24 karat price with its month and year averages and year-to-date mean.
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
magg AS (SELECT symbol, last_day(date) AS m, round_even(CAST(sum(CAST(round(sar_24k * 1000000) AS HUGEINT)) AS DOUBLE) / NULLIF(count(sar_24k) * 10000, 0), 0) / 100 AS v FROM daily GROUP BY ALL),
yagg AS (SELECT symbol, year(date) AS y, round_even(CAST(sum(CAST(round(sar_24k * 1000000) AS HUGEINT)) AS DOUBLE) / NULLIF(count(sar_24k) * 10000, 0), 0) / 100 AS v FROM daily GROUP BY ALL),
ytd AS (
    SELECT symbol, date,
           round_even(CAST(sum(CAST(round(sar_24k * 1000000) AS HUGEINT)) OVER (PARTITION BY symbol, year(date) ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) / NULLIF(count(sar_24k) OVER (PARTITION BY symbol, year(date) ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) * 10000, 0), 0) / 100 AS ytd_avg
    FROM daily
)
SELECT d.symbol, d.date, CAST(year(d.date) AS INTEGER) AS year, CAST(month(d.date) AS INTEGER) AS month, d.sar_24k,
       ma.v AS month_avg, ya.v AS year_avg, t.ytd_avg
FROM daily d
JOIN magg ma ON d.symbol = ma.symbol AND last_day(d.date) = ma.m
JOIN yagg ya ON d.symbol = ya.symbol AND year(d.date) = ya.y
JOIN ytd t ON d.symbol = t.symbol AND d.date = t.date
