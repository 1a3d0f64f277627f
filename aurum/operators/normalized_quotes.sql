-- Every distinct quote restated in USD per troy ounce of fine metal.
WITH dq AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY seq ORDER BY received_at, batch_id) AS rn0 FROM quotes) WHERE rn0 = 1
),
latest AS (
    SELECT currency, rate_date, units_per_usd FROM (
        SELECT upper(trim(currency)) AS currency, rate_date, units_per_usd,
               row_number() OVER (PARTITION BY upper(trim(currency)), rate_date ORDER BY published_at DESC, units_per_usd DESC) AS rn
        FROM fx_rates
    ) WHERE rn = 1
),
src AS (
    SELECT q.*, upper(trim(i.quote_currency)) AS currency, i.fineness, w.grams, i.symbol IS NOT NULL AS known
    FROM dq q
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
SELECT seq, symbol, ts, close, used_rate_date AS rate_date, usd_per_ozt FROM restated
