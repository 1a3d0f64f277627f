-- The three tables after a refresh at the end of 2025 and one a month later that continues from it.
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
      AND date <= DATE '2025-12-31'
),
closes AS (
    SELECT symbol, CAST(ts AS DATE) AS d, arg_max(close, (ts, seq, close)) AS close
    FROM quotes
    WHERE close IS NOT NULL AND NOT isnan(close)
      AND CAST(ts AS DATE) BETWEEN DATE '2000-01-01' AND DATE '2026-01-31'
    GROUP BY ALL
),
marks1 AS (SELECT symbol, max(date) AS mark FROM stored GROUP BY symbol),
closes1 AS (
    SELECT c.* FROM closes c LEFT JOIN marks1 m ON c.symbol = m.symbol
    WHERE d <= DATE '2025-12-31' AND (m.mark IS NULL OR d > m.mark)
),
new1_days AS (
    SELECT symbol, CAST(unnest(generate_series(min(d), DATE '2025-12-31', INTERVAL 1 DAY)) AS DATE) AS date
    FROM closes1 GROUP BY symbol
),
new1 AS (
    SELECT s.symbol, s.date,
           round_even((c.close / 31.1034768::DOUBLE) * 3.75::DOUBLE * 100, 0) / 100 AS sar_24k,
           round_even((c.close / 31.1034768::DOUBLE) * 3.75::DOUBLE * (22::DOUBLE / 24) * 100, 0) / 100 AS sar_22k,
           round_even((c.close / 31.1034768::DOUBLE) * 3.75::DOUBLE * (21::DOUBLE / 24) * 100, 0) / 100 AS sar_21k,
           round_even((c.close / 31.1034768::DOUBLE) * 3.75::DOUBLE * (18::DOUBLE / 24) * 100, 0) / 100 AS sar_18k
    FROM new1_days s ASOF JOIN closes1 c ON s.symbol = c.symbol AND s.date >= c.d
),
daily1 AS (SELECT symbol, date, sar_24k, sar_22k, sar_21k, sar_18k FROM stored UNION ALL SELECT symbol, date, sar_24k, sar_22k, sar_21k, sar_18k FROM new1),
marks2 AS (SELECT symbol, max(date) AS mark FROM daily1 GROUP BY symbol),
closes2 AS (
    SELECT c.* FROM closes c LEFT JOIN marks2 m ON c.symbol = m.symbol
    WHERE d <= DATE '2026-01-31' AND (m.mark IS NULL OR d > m.mark)
),
new2_days AS (
    SELECT symbol, CAST(unnest(generate_series(min(d), DATE '2026-01-31', INTERVAL 1 DAY)) AS DATE) AS date
    FROM closes2 GROUP BY symbol
),
new2 AS (
    SELECT s.symbol, s.date,
           round_even((c.close / 31.1034768::DOUBLE) * 3.75::DOUBLE * 100, 0) / 100 AS sar_24k,
           round_even((c.close / 31.1034768::DOUBLE) * 3.75::DOUBLE * (22::DOUBLE / 24) * 100, 0) / 100 AS sar_22k,
           round_even((c.close / 31.1034768::DOUBLE) * 3.75::DOUBLE * (21::DOUBLE / 24) * 100, 0) / 100 AS sar_21k,
           round_even((c.close / 31.1034768::DOUBLE) * 3.75::DOUBLE * (18::DOUBLE / 24) * 100, 0) / 100 AS sar_18k
    FROM new2_days s ASOF JOIN closes2 c ON s.symbol = c.symbol AND s.date >= c.d
),
daily2 AS (SELECT symbol, date, sar_24k, sar_22k, sar_21k, sar_18k FROM daily1 UNION ALL SELECT symbol, date, sar_24k, sar_22k, sar_21k, sar_18k FROM new2),
monthly_sums AS (
    SELECT symbol, CAST(date_trunc('month', date) AS DATE) AS p,
           round_even(CAST(sum(CAST(round(sar_24k * 1000000) AS HUGEINT)) AS DOUBLE) / NULLIF(count(sar_24k) * 10000, 0), 0) / 100 AS sar_24k,
           round_even(CAST(sum(CAST(round(sar_22k * 1000000) AS HUGEINT)) AS DOUBLE) / NULLIF(count(sar_22k) * 10000, 0), 0) / 100 AS sar_22k,
           round_even(CAST(sum(CAST(round(sar_21k * 1000000) AS HUGEINT)) AS DOUBLE) / NULLIF(count(sar_21k) * 10000, 0), 0) / 100 AS sar_21k,
           round_even(CAST(sum(CAST(round(sar_18k * 1000000) AS HUGEINT)) AS DOUBLE) / NULLIF(count(sar_18k) * 10000, 0), 0) / 100 AS sar_18k
    FROM daily2 GROUP BY ALL
),
monthly AS (
    SELECT p.symbol, last_day(p.p) AS date, sar_24k, sar_22k, sar_21k, sar_18k
    FROM (SELECT symbol, CAST(unnest(generate_series(min(p), max(p), INTERVAL 1 MONTH)) AS DATE) AS p
          FROM monthly_sums GROUP BY symbol) p
    LEFT JOIN monthly_sums s ON p.symbol = s.symbol AND p.p = s.p
),
yearly_sums AS (
    SELECT symbol, CAST(date_trunc('year', date) AS DATE) AS p,
           round_even(CAST(sum(CAST(round(sar_24k * 1000000) AS HUGEINT)) AS DOUBLE) / NULLIF(count(sar_24k) * 10000, 0), 0) / 100 AS sar_24k,
           round_even(CAST(sum(CAST(round(sar_22k * 1000000) AS HUGEINT)) AS DOUBLE) / NULLIF(count(sar_22k) * 10000, 0), 0) / 100 AS sar_22k,
           round_even(CAST(sum(CAST(round(sar_21k * 1000000) AS HUGEINT)) AS DOUBLE) / NULLIF(count(sar_21k) * 10000, 0), 0) / 100 AS sar_21k,
           round_even(CAST(sum(CAST(round(sar_18k * 1000000) AS HUGEINT)) AS DOUBLE) / NULLIF(count(sar_18k) * 10000, 0), 0) / 100 AS sar_18k
    FROM daily2 GROUP BY ALL
),
yearly AS (
    SELECT p.symbol, CAST(p.p + INTERVAL 1 YEAR - INTERVAL 1 DAY AS DATE) AS date, sar_24k, sar_22k, sar_21k, sar_18k
    FROM (SELECT symbol, CAST(unnest(generate_series(min(p), max(p), INTERVAL 1 YEAR)) AS DATE) AS p
          FROM yearly_sums GROUP BY symbol) p
    LEFT JOIN yearly_sums s ON p.symbol = s.symbol AND p.p = s.p
)
SELECT * FROM (
    SELECT 'daily' AS table_name, * FROM daily2
    UNION ALL SELECT 'monthly', * FROM monthly
    UNION ALL SELECT 'yearly', * FROM yearly
)
WHERE EXISTS (SELECT 1 FROM new1) OR EXISTS (SELECT 1 FROM new2)
