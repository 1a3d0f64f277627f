-- Latest published rate per currency and rate date, with the number of published versions.
WITH r AS (SELECT upper(trim(currency)) AS currency, rate_date, units_per_usd, published_at FROM fx_rates)
SELECT currency, rate_date, units_per_usd, published_at, n_versions FROM (
    SELECT *, row_number() OVER (PARTITION BY currency, rate_date ORDER BY published_at DESC, units_per_usd DESC) AS rn,
           count(*) OVER (PARTITION BY currency, rate_date) AS n_versions
    FROM r
) WHERE rn = 1
