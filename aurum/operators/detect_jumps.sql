-- Daily closes flagged when they move more than 10% from the previous quoted day.
WITH usable AS (
    SELECT symbol, CAST(ts AS DATE) AS date, ts, seq, close FROM quotes
    WHERE close IS NOT NULL AND NOT isnan(close)
),
closes AS (
    SELECT symbol, date, close FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY ts DESC, seq DESC, close DESC) AS rn FROM usable
    ) WHERE rn = 1
),
prev AS (SELECT symbol, date, close, lag(close) OVER (PARTITION BY symbol ORDER BY date) AS prev_close FROM closes),
chg AS (SELECT *, CASE WHEN prev_close <> 0 THEN (close - prev_close) / prev_close END AS change FROM prev)
SELECT symbol, date, close, prev_close, change, coalesce(abs(change) > 0.10, false) AS is_jump FROM chg
