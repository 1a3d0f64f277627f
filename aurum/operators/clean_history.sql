-- The stored text history as a clean typed daily table.
WITH typed AS (
    SELECT row_no, symbol,
           CASE WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
                THEN CAST(try_strptime(substr(trim(date), 1, 10), '%Y-%m-%d') AS DATE) END AS date,
           CASE WHEN regexp_full_match(trim(sar_24k), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(sar_24k) AS DOUBLE) END AS sar_24k,
           CASE WHEN regexp_full_match(trim(sar_22k), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(sar_22k) AS DOUBLE) END AS sar_22k,
           CASE WHEN regexp_full_match(trim(sar_21k), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(sar_21k) AS DOUBLE) END AS sar_21k,
           CASE WHEN regexp_full_match(trim(sar_18k), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(sar_18k) AS DOUBLE) END AS sar_18k
    FROM price_history
),
passing AS (
    SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY row_no) AS rn
    FROM typed
    WHERE date IS NOT NULL AND date <= DATE '2026-01-31'
      AND (sar_24k IS NOT NULL OR sar_22k IS NOT NULL OR sar_21k IS NOT NULL OR sar_18k IS NOT NULL)
),
clean AS (SELECT symbol, date, sar_24k, sar_22k, sar_21k, sar_18k FROM passing WHERE rn = 1)
SELECT * FROM clean
