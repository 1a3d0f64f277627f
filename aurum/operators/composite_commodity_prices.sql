-- The median of each metal's validated closes in USD per fine troy ounce, carried over days without any.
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
),
closes AS (
    SELECT symbol, CAST(ts AS DATE) AS d, arg_max(usd_per_ozt, (ts, seq, usd_per_ozt)) AS close
    FROM restated
    WHERE usd_per_ozt IS NOT NULL AND NOT isnan(usd_per_ozt) AND usd_per_ozt > 0
      AND CAST(ts AS DATE) BETWEEN DATE '2000-01-01' AND DATE '2026-01-31'
    GROUP BY ALL
),
neighbours AS (
    SELECT *, lag(close) OVER days AS before, lead(close) OVER days AS after
    FROM closes WINDOW days AS (PARTITION BY symbol ORDER BY d)
),
kept AS (
    SELECT symbol, d, close FROM neighbours
    WHERE before IS NULL OR after IS NULL
       OR NOT ((close > 2 * before AND close > 2 * after) OR (close < before / 2 AND close < after / 2))
),
metals AS (
    SELECT lower(trim(i.commodity)) AS commodity, k.d, median(k.close) AS close, count(*) AS n
    FROM kept k JOIN instruments i ON k.symbol = i.symbol GROUP BY ALL
),
spine AS (
    SELECT commodity, CAST(unnest(generate_series(min(d), DATE '2026-01-31', INTERVAL 1 DAY)) AS DATE) AS date
    FROM metals GROUP BY commodity
),
gram AS (
    SELECT s.commodity, s.date, (m.close / 31.1034768::DOUBLE) * 3.75::DOUBLE AS g, CASE WHEN m.d = s.date THEN m.n ELSE 0 END AS n
    FROM spine s ASOF JOIN metals m ON s.commodity = m.commodity AND s.date >= m.d
)
SELECT commodity, date,
       round_even(g * 100, 0) / 100 AS sar_24k,
       round_even(g * (22::DOUBLE / 24) * 100, 0) / 100 AS sar_22k,
       round_even(g * (21::DOUBLE / 24) * 100, 0) / 100 AS sar_21k,
       round_even(g * (18::DOUBLE / 24) * 100, 0) / 100 AS sar_18k,
       n AS n_symbols
FROM gram
