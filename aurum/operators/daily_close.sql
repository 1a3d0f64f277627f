-- One close per symbol and calendar day: the last usable quote by ts, seq, close; distinct seq count.
WITH usable AS (
    SELECT symbol, CAST(ts AS DATE) AS date, ts, seq, close
    FROM quotes WHERE close IS NOT NULL AND NOT isnan(close)
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY ts DESC, seq DESC, close DESC) AS rn
    FROM usable
),
counts AS (SELECT symbol, date, count(DISTINCT seq) AS n_quotes FROM usable GROUP BY ALL)
SELECT r.symbol, r.date, r.close, r.ts AS last_ts, c.n_quotes
FROM ranked r JOIN counts c ON r.symbol = c.symbol AND r.date = c.date
WHERE r.rn = 1
