-- Monthly means of the stored daily table, holes and all.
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
agg AS (
    SELECT symbol, CAST(date_trunc('month', date) AS DATE) AS p,
           round_even(CAST(sum(CAST(round(sar_24k * 1000000) AS HUGEINT)) AS DOUBLE) / NULLIF(count(sar_24k) * 10000, 0), 0) / 100 AS sar_24k,
           round_even(CAST(sum(CAST(round(sar_22k * 1000000) AS HUGEINT)) AS DOUBLE) / NULLIF(count(sar_22k) * 10000, 0), 0) / 100 AS sar_22k,
           round_even(CAST(sum(CAST(round(sar_21k * 1000000) AS HUGEINT)) AS DOUBLE) / NULLIF(count(sar_21k) * 10000, 0), 0) / 100 AS sar_21k,
           round_even(CAST(sum(CAST(round(sar_18k * 1000000) AS HUGEINT)) AS DOUBLE) / NULLIF(count(sar_18k) * 10000, 0), 0) / 100 AS sar_18k
    FROM stored GROUP BY ALL
),
bounds AS (SELECT symbol, min(p) AS lo, max(p) AS hi FROM agg GROUP BY symbol),
ps AS (
    SELECT symbol, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS p FROM bounds
)
SELECT ps.symbol, last_day(ps.p) AS date, agg.sar_24k, agg.sar_22k, agg.sar_21k, agg.sar_18k
FROM ps LEFT JOIN agg ON ps.symbol = agg.symbol AND ps.p = agg.p
