-- One row per seq: the copy with the earliest received_at, then the lowest batch_id.
SELECT seq, symbol, ts, open, high, low, close, volume, batch_id, received_at FROM (
    SELECT *, row_number() OVER (PARTITION BY seq ORDER BY received_at, batch_id) AS rn FROM quotes
) WHERE rn = 1
