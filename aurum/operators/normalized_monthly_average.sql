-- Monthly means of the multi-currency backfill, empty months included.
WITH latest AS (
    SELECT currency, rate_date, units_per_usd FROM (
        SELECT upper(trim(currency)) AS currency, rate_date, units_per_usd,
               row_number() OVER (PARTITION BY upper(trim(currency)), rate_date ORDER BY published_at DESC, units_per_usd DESC) AS rn
        FROM fx_rates
    ) WHERE rn = 1
),
src AS (
    SELECT q.*, upper(trim(i.quote_currency)) AS currency, i.fineness, w.grams, i.symbol IS NOT NULL AS known
    FROM quotes q
    LEFT JOIN instruments i ON q.symbol = i.symbol
    LEFT JOIN weight_units w ON i.quote_unit = w.unit
),
rated AS (
    SELECT s.*, l.rate_date AS fx_date, l.units_per_usd
    FROM src s ASOF LEFT JOIN latest l ON s.currency = l.currency AND CAST(s.ts AS DATE) >= l.rate_date
),
norm AS (
    SELECT *,
           CASE WHEN currency = 'USD' THEN 1.0::DOUBLE ELSE units_per_usd END AS r,
           CASE WHEN currency = 'USD' THEN NULL ELSE fx_date END AS used_rate_date
    FROM rated
),
restated AS (
    SELECT *,
           CASE WHEN close IS NOT NULL AND NOT isnan(close) AND known AND grams IS NOT NULL AND r IS NOT NULL
                     AND r <> 0 AND grams <> 0 AND fineness IS NOT NULL AND fineness <> 0
                THEN close / r / (grams / 31.1034768::DOUBLE) / fineness END AS usd_per_ozt
    FROM norm
)
, usable AS (
    SELECT symbol, CAST(ts AS DATE) AS d, ts, seq, usd_per_ozt AS close FROM restated
    WHERE usd_per_ozt IS NOT NULL AND NOT isnan(usd_per_ozt)
      AND CAST(ts AS DATE) BETWEEN DATE '2000-01-01' AND DATE '2026-01-31'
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
, nb AS (SELECT symbol, date,
       round_even(g * 100, 0) / 100 AS sar_24k,
       round_even(g * (22::DOUBLE / 24) * 100, 0) / 100 AS sar_22k,
       round_even(g * (21::DOUBLE / 24) * 100, 0) / 100 AS sar_21k,
       round_even(g * (18::DOUBLE / 24) * 100, 0) / 100 AS sar_18k
FROM gram)
, agg AS (
    SELECT symbol, CAST(date_trunc('month', date) AS DATE) AS p,
           round_even(CAST(sum(CAST(round(sar_24k * 1000000) AS HUGEINT)) AS DOUBLE) / NULLIF(count(sar_24k) * 10000, 0), 0) / 100 AS sar_24k,
           round_even(CAST(sum(CAST(round(sar_22k * 1000000) AS HUGEINT)) AS DOUBLE) / NULLIF(count(sar_22k) * 10000, 0), 0) / 100 AS sar_22k,
           round_even(CAST(sum(CAST(round(sar_21k * 1000000) AS HUGEINT)) AS DOUBLE) / NULLIF(count(sar_21k) * 10000, 0), 0) / 100 AS sar_21k,
           round_even(CAST(sum(CAST(round(sar_18k * 1000000) AS HUGEINT)) AS DOUBLE) / NULLIF(count(sar_18k) * 10000, 0), 0) / 100 AS sar_18k
    FROM nb GROUP BY ALL
),
bounds AS (SELECT symbol, min(p) AS lo, max(p) AS hi FROM agg GROUP BY symbol),
ps AS (
    SELECT symbol, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS p FROM bounds
)
SELECT ps.symbol, last_day(ps.p) AS date, agg.sar_24k, agg.sar_22k, agg.sar_21k, agg.sar_18k
FROM ps LEFT JOIN agg ON ps.symbol = agg.symbol AND ps.p = agg.p
