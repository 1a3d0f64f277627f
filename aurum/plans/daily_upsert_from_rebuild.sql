-- Rebuilt rows merged into the loaded stored rows, with the action taken for each day.
WITH dated AS (
    SELECT row_no, symbol,
           CASE WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
                THEN CAST(try_strptime(substr(trim(date), 1, 10), '%Y-%m-%d') AS DATE) END AS date,
           sar_24k, sar_22k, sar_21k, sar_18k
    FROM price_history
),
first_rows AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY row_no) AS rn
        FROM dated WHERE date IS NOT NULL
    ) WHERE rn = 1
),
typed AS (
    SELECT symbol, date,
           CASE WHEN regexp_full_match(trim(sar_24k), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(sar_24k) AS DOUBLE) END AS sar_24k,
           CASE WHEN regexp_full_match(trim(sar_22k), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(sar_22k) AS DOUBLE) END AS sar_22k,
           CASE WHEN regexp_full_match(trim(sar_21k), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(sar_21k) AS DOUBLE) END AS sar_21k,
           CASE WHEN regexp_full_match(trim(sar_18k), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(sar_18k) AS DOUBLE) END AS sar_18k
    FROM first_rows
),
stored AS (
    SELECT * FROM typed
    WHERE (sar_24k IS NOT NULL OR sar_22k IS NOT NULL OR sar_21k IS NOT NULL OR sar_18k IS NOT NULL)
      AND date <= DATE '2026-01-31'
),
rb_usable AS (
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
SELECT coalesce(r.symbol, s.symbol) AS symbol, coalesce(r.date, s.date) AS date,
       CASE WHEN r.symbol IS NOT NULL THEN r.sar_24k ELSE s.sar_24k END AS sar_24k,
       CASE WHEN r.symbol IS NOT NULL THEN r.sar_22k ELSE s.sar_22k END AS sar_22k,
       CASE WHEN r.symbol IS NOT NULL THEN r.sar_21k ELSE s.sar_21k END AS sar_21k,
       CASE WHEN r.symbol IS NOT NULL THEN r.sar_18k ELSE s.sar_18k END AS sar_18k,
       CASE WHEN s.symbol IS NULL THEN 'inserted'
            WHEN r.symbol IS NULL THEN 'kept'
            WHEN s.sar_24k IS NOT DISTINCT FROM r.sar_24k AND s.sar_22k IS NOT DISTINCT FROM r.sar_22k
             AND s.sar_21k IS NOT DISTINCT FROM r.sar_21k AND s.sar_18k IS NOT DISTINCT FROM r.sar_18k THEN 'unchanged'
            ELSE 'updated' END AS action
FROM stored s FULL OUTER JOIN rebuilt r ON s.symbol = r.symbol AND s.date = r.date
