-- Per listed instrument: usable quote history and distinct days quoted outside its listing.
WITH u AS (
    SELECT symbol, seq, CAST(ts AS DATE) AS day FROM quotes WHERE close IS NOT NULL AND NOT isnan(close)
)
SELECT i.symbol,
       (SELECT count(DISTINCT seq) FROM u WHERE u.symbol = i.symbol) AS n_quotes,
       (SELECT min(day) FROM u WHERE u.symbol = i.symbol) AS first_day,
       (SELECT max(day) FROM u WHERE u.symbol = i.symbol) AS last_day,
       (SELECT count(DISTINCT day) FROM u WHERE u.symbol = i.symbol
          AND (day < i.listed_on OR (i.delisted_on IS NOT NULL AND day > i.delisted_on))) AS n_days_outside
FROM instruments i
