-- First and last usable quoted day of each symbol from 2000-01-01 through 2026-01-31.
SELECT symbol, min(CAST(ts AS DATE)) AS series_start, max(CAST(ts AS DATE)) AS last_quote_day
FROM quotes
WHERE close IS NOT NULL AND NOT isnan(close)
  AND CAST(ts AS DATE) BETWEEN DATE '2000-01-01' AND DATE '2026-01-31'
GROUP BY symbol
