-- Every currency and day from 2000-01-01 through 2026-01-31 with the latest rate dated on or before it.
WITH r AS (SELECT upper(trim(currency)) AS currency, rate_date, units_per_usd, published_at FROM fx_rates),
latest AS (
    SELECT currency, rate_date, units_per_usd FROM (
        SELECT *, row_number() OVER (PARTITION BY currency, rate_date ORDER BY published_at DESC, units_per_usd DESC) AS rn FROM r
    ) WHERE rn = 1
),
days AS (
    SELECT c.currency, CAST(unnest(generate_series(DATE '2000-01-01', DATE '2026-01-31', INTERVAL 1 DAY)) AS DATE) AS date
    FROM (SELECT DISTINCT currency FROM latest) c
)
SELECT d.currency, d.date, l.units_per_usd, l.rate_date
FROM days d ASOF LEFT JOIN latest l ON d.currency = l.currency AND d.date >= l.rate_date
