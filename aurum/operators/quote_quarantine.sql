-- Every quote with the first reason it is unusable (no_close, out_of_range, unknown_symbol, not_positive).
SELECT q.seq, q.batch_id, q.symbol, q.ts,
       CASE WHEN q.close IS NULL OR isnan(q.close) THEN 'no_close'
            WHEN CAST(q.ts AS DATE) < DATE '2000-01-01' OR CAST(q.ts AS DATE) > DATE '2026-01-31' THEN 'out_of_range'
            WHEN NOT EXISTS (SELECT 1 FROM instruments i WHERE i.symbol = q.symbol) THEN 'unknown_symbol'
            WHEN q.close <= 0 THEN 'not_positive'
       END AS reason
FROM quotes q
