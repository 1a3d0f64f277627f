-- Per symbol of quotes or history: mark, window start, whether a run is due and has quotes.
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
syms AS (SELECT symbol FROM quotes UNION SELECT symbol FROM price_history),
marks AS (SELECT symbol, max(date) AS mark FROM stored GROUP BY symbol),
plan AS (
    SELECT s.symbol, m.mark AS high_water_mark, coalesce(m.mark + 1, DATE '2000-01-01') AS window_start
    FROM syms s LEFT JOIN marks m ON s.symbol = m.symbol
)
SELECT p.symbol, p.high_water_mark, p.window_start, p.window_start <= DATE '2026-01-31' AS needs_run,
       EXISTS (SELECT 1 FROM quotes q WHERE q.symbol = p.symbol AND q.close IS NOT NULL AND NOT isnan(q.close)
               AND CAST(q.ts AS DATE) BETWEEN p.window_start AND DATE '2026-01-31') AS has_quotes
FROM plan p
