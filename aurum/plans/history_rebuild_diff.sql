-- Days where the loaded stored table and a full backfill from quotes disagree.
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
usable AS (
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
SELECT coalesce(s.symbol, d.symbol) AS symbol, coalesce(s.date, d.date) AS date,
       CASE WHEN d.symbol IS NULL THEN 'only_stored' WHEN s.symbol IS NULL THEN 'only_rebuilt' ELSE 'different' END AS status,
       s.sar_24k AS stored_24k, d.sar_24k AS rebuilt_24k
FROM stored s FULL OUTER JOIN daily d ON s.symbol = d.symbol AND s.date = d.date
WHERE s.symbol IS NULL OR d.symbol IS NULL
   OR s.sar_24k IS DISTINCT FROM d.sar_24k OR s.sar_22k IS DISTINCT FROM d.sar_22k
   OR s.sar_21k IS DISTINCT FROM d.sar_21k OR s.sar_18k IS DISTINCT FROM d.sar_18k
