-- The daily table rebuilt from succeeded batches, the latest delivering batch winning each day.
WITH rb_usable AS (
    SELECT q.symbol, CAST(q.ts AS DATE) AS d, q.ts, q.seq, q.close, b.finished_at, b.batch_id
    FROM quotes q JOIN load_batches b ON q.batch_id = b.batch_id AND b.status = 'succeeded'
    WHERE q.close IS NOT NULL AND NOT isnan(q.close)
      AND CAST(q.ts AS DATE) BETWEEN DATE '2000-01-01' AND DATE '2026-01-31'
),
rb_closes AS (
    SELECT symbol, d, close FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol, d
                                     ORDER BY finished_at DESC, batch_id DESC, ts DESC, seq DESC, close DESC) AS rn
        FROM rb_usable
    ) WHERE rn = 1
),
rb_firsts AS (SELECT symbol, min(d) AS first_day FROM rb_closes GROUP BY symbol),
rb_spine AS (
    SELECT symbol, CAST(unnest(generate_series(first_day, DATE '2026-01-31', INTERVAL 1 DAY)) AS DATE) AS date FROM rb_firsts
),
rb_filled AS (SELECT s.symbol, s.date, c.close FROM rb_spine s ASOF JOIN rb_closes c ON s.symbol = c.symbol AND s.date >= c.d),
rb_gram AS (SELECT symbol, date, (close / 31.1034768::DOUBLE) * 3.75::DOUBLE AS g FROM rb_filled),
rebuilt AS (
    SELECT symbol, date,
           round_even(g * 100, 0) / 100 AS sar_24k,
           round_even(g * (22::DOUBLE / 24) * 100, 0) / 100 AS sar_22k,
           round_even(g * (21::DOUBLE / 24) * 100, 0) / 100 AS sar_21k,
           round_even(g * (18::DOUBLE / 24) * 100, 0) / 100 AS sar_18k
    FROM rb_gram
)
SELECT * FROM rebuilt
