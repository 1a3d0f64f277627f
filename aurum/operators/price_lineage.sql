-- Each filled day's price with the quote it carries and the first copy of that quote.
WITH copies AS (
    SELECT symbol, CAST(ts AS DATE) AS d, ts, seq, close, received_at, batch_id
    FROM quotes
    WHERE close IS NOT NULL AND NOT isnan(close)
      AND CAST(ts AS DATE) BETWEEN DATE '2000-01-01' AND DATE '2026-01-31'
),
sources AS (
    SELECT * FROM copies
    QUALIFY row_number() OVER (PARTITION BY symbol, d ORDER BY ts DESC, seq DESC, close DESC, received_at, batch_id) = 1
),
spine AS (
    SELECT symbol, CAST(unnest(generate_series(min(d), DATE '2026-01-31', INTERVAL 1 DAY)) AS DATE) AS date
    FROM sources GROUP BY symbol
),
providers AS (SELECT batch_id, min(provider) AS provider FROM load_batches GROUP BY batch_id)
SELECT s.symbol, s.date, round_even((q.close / 31.1034768::DOUBLE) * 3.75::DOUBLE * 100, 0) / 100 AS sar_24k,
       q.d AS source_date, q.seq, q.ts, q.close, q.batch_id, q.received_at, p.provider
FROM spine s ASOF JOIN sources q ON s.symbol = q.symbol AND s.date >= q.d
LEFT JOIN providers p ON q.batch_id = p.batch_id
