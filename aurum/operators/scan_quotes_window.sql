-- Raw quotes of the four benchmark futures from 2020-01-01 (inclusive) to 2021-01-01 (exclusive).
SELECT seq, symbol, ts, open, high, low, close, volume, batch_id, received_at
FROM quotes
WHERE symbol IN ('AUF1', 'AGF1', 'PTF1', 'PDF1')
  AND ts >= TIMESTAMP '2020-01-01 00:00:00' AND ts < TIMESTAMP '2021-01-01 00:00:00'
