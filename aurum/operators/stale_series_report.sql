-- Symbols whose last usable quoted day is more than 30 days before 2026-01-31.
SELECT symbol, last_quote_day, CAST(DATE '2026-01-31' - last_quote_day AS INTEGER) AS age_days FROM (
    SELECT symbol, max(CAST(ts AS DATE)) AS last_quote_day
    FROM quotes
    WHERE close IS NOT NULL AND NOT isnan(close)
      AND CAST(ts AS DATE) BETWEEN DATE '2000-01-01' AND DATE '2026-01-31'
    GROUP BY symbol
) WHERE DATE '2026-01-31' - last_quote_day > 30
