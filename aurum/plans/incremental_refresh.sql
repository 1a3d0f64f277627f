-- Stored rows plus new days built from quotes after each symbol's mark (holes left as they fall).
WITH dated AS (
    SELECT row_no, symbol,
           CASE WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
                THEN CAST(try_strptime(substr(trim(date), 1, 10), '%Y-%m-%d') AS DATE) END AS date,
           sar_24k, sar_22k, sar_21k, sar_18k
    FROM price_history
),
first_rows AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY row_no) AS rn
        FROM dated WHERE date IS NOT NULL
    ) WHERE rn = 1
),
typed AS (
    SELECT symbol, date,
           CASE WHEN regexp_full_match(trim(sar_24k), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(sar_24k) AS DOUBLE) END AS sar_24k,
           CASE WHEN regexp_full_match(trim(sar_22k), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(sar_22k) AS DOUBLE) END AS sar_22k,
           CASE WHEN regexp_full_match(trim(sar_21k), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(sar_21k) AS DOUBLE) END AS sar_21k,
           CASE WHEN regexp_full_match(trim(sar_18k), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(sar_18k) AS DOUBLE) END AS sar_18k
    FROM first_rows
),
stored AS (
    SELECT * FROM typed
    WHERE (sar_24k IS NOT NULL OR sar_22k IS NOT NULL OR sar_21k IS NOT NULL OR sar_18k IS NOT NULL)
      AND date <= DATE '2026-01-31'
),
marks AS (SELECT symbol, max(date) AS mark FROM stored GROUP BY symbol),
lastrow AS (SELECT s.* FROM stored s JOIN marks m ON s.symbol = m.symbol AND s.date = m.mark),
usable AS (
    SELECT q.symbol, CAST(q.ts AS DATE) AS d, q.ts, q.seq, q.close
    FROM quotes q LEFT JOIN marks m ON q.symbol = m.symbol
    WHERE q.close IS NOT NULL AND NOT isnan(q.close)
      AND CAST(q.ts AS DATE) <= DATE '2026-01-31'
      AND CAST(q.ts AS DATE) >= coalesce(m.mark + 1, DATE '2000-01-01')
),
closes AS (
    SELECT symbol, d, close FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol, d ORDER BY ts DESC, seq DESC, close DESC) AS rn FROM usable
    ) WHERE rn = 1
),
firsts AS (SELECT symbol, min(d) AS first_day FROM closes GROUP BY symbol),
spine AS (
    SELECT symbol, CAST(unnest(generate_series(first_day, DATE '2026-01-31', INTERVAL 1 DAY)) AS DATE) AS date FROM firsts
),
filled AS (SELECT s.symbol, s.date, c.close FROM spine s ASOF JOIN closes c ON s.symbol = c.symbol AND s.date >= c.d),
gram AS (SELECT symbol, date, (close / 31.1034768::DOUBLE) * 3.75::DOUBLE AS g FROM filled)
SELECT symbol, date, sar_24k, sar_22k, sar_21k, sar_18k FROM stored
UNION ALL
SELECT symbol, date,
       round_even(g * 100, 0) / 100 AS sar_24k,
       round_even(g * (22::DOUBLE / 24) * 100, 0) / 100 AS sar_22k,
       round_even(g * (21::DOUBLE / 24) * 100, 0) / 100 AS sar_21k,
       round_even(g * (18::DOUBLE / 24) * 100, 0) / 100 AS sar_18k
FROM gram
