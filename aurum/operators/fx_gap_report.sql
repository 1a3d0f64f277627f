-- Weekdays strictly between a currency's first and last rate date with no published rate.
WITH r AS (SELECT DISTINCT upper(trim(currency)) AS currency, rate_date FROM fx_rates),
bounds AS (SELECT currency, min(rate_date) AS lo, max(rate_date) AS hi FROM r GROUP BY currency),
days AS (
    SELECT currency, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM bounds
),
missing AS (
    SELECT d.currency, d.date FROM days d ANTI JOIN r ON d.currency = r.currency AND d.date = r.rate_date
    WHERE isodow(d.date) <= 5
)
SELECT m.currency, m.date, CAST(m.date - r.rate_date AS INTEGER) AS days_since_rate
FROM missing m ASOF JOIN r ON m.currency = r.currency AND m.date > r.rate_date
