-- Keys whose prices differ between the tables published at the end of 2025 and a month later.
WITH old_closes AS (
    SELECT symbol, CAST(ts AS DATE) AS d, arg_max(close, (ts, seq, close)) AS close
    FROM quotes
    WHERE close IS NOT NULL AND NOT isnan(close) AND received_at < TIMESTAMP '2026-01-01'
      AND CAST(ts AS DATE) BETWEEN DATE '2000-01-01' AND DATE '2025-12-31'
    GROUP BY ALL
),
old_daily_days AS (
    SELECT symbol, CAST(unnest(generate_series(min(d), DATE '2025-12-31', INTERVAL 1 DAY)) AS DATE) AS date
    FROM old_closes GROUP BY symbol
),
old_daily AS (
    SELECT s.symbol, s.date,
           round_even((c.close / 31.1034768::DOUBLE) * 3.75::DOUBLE * 100, 0) / 100 AS sar_24k,
           round_even((c.close / 31.1034768::DOUBLE) * 3.75::DOUBLE * (22::DOUBLE / 24) * 100, 0) / 100 AS sar_22k,
           round_even((c.close / 31.1034768::DOUBLE) * 3.75::DOUBLE * (21::DOUBLE / 24) * 100, 0) / 100 AS sar_21k,
           round_even((c.close / 31.1034768::DOUBLE) * 3.75::DOUBLE * (18::DOUBLE / 24) * 100, 0) / 100 AS sar_18k
    FROM old_daily_days s ASOF JOIN old_closes c ON s.symbol = c.symbol AND s.date >= c.d
),
old_monthly_sums AS (
    SELECT symbol, CAST(date_trunc('month', date) AS DATE) AS p,
           round_even(CAST(sum(CAST(round(sar_24k * 1000000) AS HUGEINT)) AS DOUBLE) / NULLIF(count(sar_24k) * 10000, 0), 0) / 100 AS sar_24k,
           round_even(CAST(sum(CAST(round(sar_22k * 1000000) AS HUGEINT)) AS DOUBLE) / NULLIF(count(sar_22k) * 10000, 0), 0) / 100 AS sar_22k,
           round_even(CAST(sum(CAST(round(sar_21k * 1000000) AS HUGEINT)) AS DOUBLE) / NULLIF(count(sar_21k) * 10000, 0), 0) / 100 AS sar_21k,
           round_even(CAST(sum(CAST(round(sar_18k * 1000000) AS HUGEINT)) AS DOUBLE) / NULLIF(count(sar_18k) * 10000, 0), 0) / 100 AS sar_18k
    FROM old_daily GROUP BY ALL
),
old_monthly AS (
    SELECT p.symbol, last_day(p.p) AS date, sar_24k, sar_22k, sar_21k, sar_18k
    FROM (SELECT symbol, CAST(unnest(generate_series(min(p), max(p), INTERVAL 1 MONTH)) AS DATE) AS p
          FROM old_monthly_sums GROUP BY symbol) p
    LEFT JOIN old_monthly_sums s ON p.symbol = s.symbol AND p.p = s.p
),
old_yearly_sums AS (
    SELECT symbol, CAST(date_trunc('year', date) AS DATE) AS p,
           round_even(CAST(sum(CAST(round(sar_24k * 1000000) AS HUGEINT)) AS DOUBLE) / NULLIF(count(sar_24k) * 10000, 0), 0) / 100 AS sar_24k,
           round_even(CAST(sum(CAST(round(sar_22k * 1000000) AS HUGEINT)) AS DOUBLE) / NULLIF(count(sar_22k) * 10000, 0), 0) / 100 AS sar_22k,
           round_even(CAST(sum(CAST(round(sar_21k * 1000000) AS HUGEINT)) AS DOUBLE) / NULLIF(count(sar_21k) * 10000, 0), 0) / 100 AS sar_21k,
           round_even(CAST(sum(CAST(round(sar_18k * 1000000) AS HUGEINT)) AS DOUBLE) / NULLIF(count(sar_18k) * 10000, 0), 0) / 100 AS sar_18k
    FROM old_daily GROUP BY ALL
),
old_yearly AS (
    SELECT p.symbol, CAST(p.p + INTERVAL 1 YEAR - INTERVAL 1 DAY AS DATE) AS date, sar_24k, sar_22k, sar_21k, sar_18k
    FROM (SELECT symbol, CAST(unnest(generate_series(min(p), max(p), INTERVAL 1 YEAR)) AS DATE) AS p
          FROM old_yearly_sums GROUP BY symbol) p
    LEFT JOIN old_yearly_sums s ON p.symbol = s.symbol AND p.p = s.p
),
old AS (
    SELECT 'daily' AS table_name, * FROM old_daily
    UNION ALL SELECT 'monthly', * FROM old_monthly
    UNION ALL SELECT 'yearly', * FROM old_yearly
),
new_closes AS (
    SELECT symbol, CAST(ts AS DATE) AS d, arg_max(close, (ts, seq, close)) AS close
    FROM quotes
    WHERE close IS NOT NULL AND NOT isnan(close)
      AND CAST(ts AS DATE) BETWEEN DATE '2000-01-01' AND DATE '2026-01-31'
    GROUP BY ALL
),
new_daily_days AS (
    SELECT symbol, CAST(unnest(generate_series(min(d), DATE '2026-01-31', INTERVAL 1 DAY)) AS DATE) AS date
    FROM new_closes GROUP BY symbol
),
new_daily AS (
    SELECT s.symbol, s.date,
           round_even((c.close / 31.1034768::DOUBLE) * 3.75::DOUBLE * 100, 0) / 100 AS sar_24k,
           round_even((c.close / 31.1034768::DOUBLE) * 3.75::DOUBLE * (22::DOUBLE / 24) * 100, 0) / 100 AS sar_22k,
           round_even((c.close / 31.1034768::DOUBLE) * 3.75::DOUBLE * (21::DOUBLE / 24) * 100, 0) / 100 AS sar_21k,
           round_even((c.close / 31.1034768::DOUBLE) * 3.75::DOUBLE * (18::DOUBLE / 24) * 100, 0) / 100 AS sar_18k
    FROM new_daily_days s ASOF JOIN new_closes c ON s.symbol = c.symbol AND s.date >= c.d
),
new_monthly_sums AS (
    SELECT symbol, CAST(date_trunc('month', date) AS DATE) AS p,
           round_even(CAST(sum(CAST(round(sar_24k * 1000000) AS HUGEINT)) AS DOUBLE) / NULLIF(count(sar_24k) * 10000, 0), 0) / 100 AS sar_24k,
           round_even(CAST(sum(CAST(round(sar_22k * 1000000) AS HUGEINT)) AS DOUBLE) / NULLIF(count(sar_22k) * 10000, 0), 0) / 100 AS sar_22k,
           round_even(CAST(sum(CAST(round(sar_21k * 1000000) AS HUGEINT)) AS DOUBLE) / NULLIF(count(sar_21k) * 10000, 0), 0) / 100 AS sar_21k,
           round_even(CAST(sum(CAST(round(sar_18k * 1000000) AS HUGEINT)) AS DOUBLE) / NULLIF(count(sar_18k) * 10000, 0), 0) / 100 AS sar_18k
    FROM new_daily GROUP BY ALL
),
new_monthly AS (
    SELECT p.symbol, last_day(p.p) AS date, sar_24k, sar_22k, sar_21k, sar_18k
    FROM (SELECT symbol, CAST(unnest(generate_series(min(p), max(p), INTERVAL 1 MONTH)) AS DATE) AS p
          FROM new_monthly_sums GROUP BY symbol) p
    LEFT JOIN new_monthly_sums s ON p.symbol = s.symbol AND p.p = s.p
),
new_yearly_sums AS (
    SELECT symbol, CAST(date_trunc('year', date) AS DATE) AS p,
           round_even(CAST(sum(CAST(round(sar_24k * 1000000) AS HUGEINT)) AS DOUBLE) / NULLIF(count(sar_24k) * 10000, 0), 0) / 100 AS sar_24k,
           round_even(CAST(sum(CAST(round(sar_22k * 1000000) AS HUGEINT)) AS DOUBLE) / NULLIF(count(sar_22k) * 10000, 0), 0) / 100 AS sar_22k,
           round_even(CAST(sum(CAST(round(sar_21k * 1000000) AS HUGEINT)) AS DOUBLE) / NULLIF(count(sar_21k) * 10000, 0), 0) / 100 AS sar_21k,
           round_even(CAST(sum(CAST(round(sar_18k * 1000000) AS HUGEINT)) AS DOUBLE) / NULLIF(count(sar_18k) * 10000, 0), 0) / 100 AS sar_18k
    FROM new_daily GROUP BY ALL
),
new_yearly AS (
    SELECT p.symbol, CAST(p.p + INTERVAL 1 YEAR - INTERVAL 1 DAY AS DATE) AS date, sar_24k, sar_22k, sar_21k, sar_18k
    FROM (SELECT symbol, CAST(unnest(generate_series(min(p), max(p), INTERVAL 1 YEAR)) AS DATE) AS p
          FROM new_yearly_sums GROUP BY symbol) p
    LEFT JOIN new_yearly_sums s ON p.symbol = s.symbol AND p.p = s.p
),
new AS (
    SELECT 'daily' AS table_name, * FROM new_daily
    UNION ALL SELECT 'monthly', * FROM new_monthly
    UNION ALL SELECT 'yearly', * FROM new_yearly
)
SELECT table_name, symbol, date,
       CASE WHEN o.table_name IS NULL THEN 'added' WHEN n.table_name IS NULL THEN 'removed' ELSE 'changed' END AS status,
       o.sar_24k AS old_sar_24k, o.sar_22k AS old_sar_22k, o.sar_21k AS old_sar_21k, o.sar_18k AS old_sar_18k,
       n.sar_24k AS new_sar_24k, n.sar_22k AS new_sar_22k, n.sar_21k AS new_sar_21k, n.sar_18k AS new_sar_18k
FROM old o FULL JOIN new n USING (table_name, symbol, date)
WHERE o.table_name IS NULL OR n.table_name IS NULL
   OR NOT (o.sar_24k IS NOT DISTINCT FROM n.sar_24k AND o.sar_22k IS NOT DISTINCT FROM n.sar_22k AND o.sar_21k IS NOT DISTINCT FROM n.sar_21k AND o.sar_18k IS NOT DISTINCT FROM n.sar_18k)
