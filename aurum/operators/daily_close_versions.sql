-- The close at every moment at which a quote of the day arrived; a period ends when the value changes.
WITH usable AS (
    SELECT DISTINCT symbol, CAST(ts AS DATE) AS date, ts, seq, close, received_at
    FROM quotes WHERE close IS NOT NULL AND NOT isnan(close)
),
moments AS (SELECT DISTINCT symbol, date, received_at FROM usable),
known AS (
    SELECT m.symbol, m.date, m.received_at, arg_max(u.close, (u.ts, u.seq, u.close)) AS close
    FROM moments m JOIN usable u ON m.symbol = u.symbol AND m.date = u.date AND u.received_at <= m.received_at
    GROUP BY ALL
),
changes AS (
    SELECT * FROM known
    QUALIFY lag(close) OVER (PARTITION BY symbol, date ORDER BY received_at) IS DISTINCT FROM close
)
SELECT symbol, date, row_number() OVER w AS version, close, received_at AS valid_from, lead(received_at) OVER w AS valid_to
FROM changes WINDOW w AS (PARTITION BY symbol, date ORDER BY received_at)
