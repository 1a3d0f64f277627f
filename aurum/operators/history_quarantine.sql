-- Every stored row that cleaning drops, with the first reason: bad_date, no_price, future, duplicate.
WITH typed AS (
    SELECT row_no, symbol, date AS date_text,
           CASE WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
                THEN CAST(try_strptime(substr(trim(date), 1, 10), '%Y-%m-%d') AS DATE) END AS date,
           (regexp_full_match(trim(sar_24k), '-?[0-9]+(\.[0-9]+)?') AND TRY_CAST(trim(sar_24k) AS DOUBLE) IS NOT NULL)
           OR (regexp_full_match(trim(sar_22k), '-?[0-9]+(\.[0-9]+)?') AND TRY_CAST(trim(sar_22k) AS DOUBLE) IS NOT NULL)
           OR (regexp_full_match(trim(sar_21k), '-?[0-9]+(\.[0-9]+)?') AND TRY_CAST(trim(sar_21k) AS DOUBLE) IS NOT NULL)
           OR (regexp_full_match(trim(sar_18k), '-?[0-9]+(\.[0-9]+)?') AND TRY_CAST(trim(sar_18k) AS DOUBLE) IS NOT NULL)
           AS has_price
    FROM price_history
),
checked AS (
    SELECT *, CASE WHEN date IS NULL THEN 'bad_date'
                   WHEN NOT coalesce(has_price, false) THEN 'no_price'
                   WHEN date > DATE '2026-01-31' THEN 'future' END AS early
    FROM typed
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY row_no) AS rn FROM checked WHERE early IS NULL
)
SELECT row_no, symbol, date_text, early AS reason FROM checked WHERE early IS NOT NULL
UNION ALL
SELECT row_no, symbol, date_text, 'duplicate' FROM ranked WHERE rn > 1
