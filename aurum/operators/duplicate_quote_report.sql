-- Per batch: rows, distinct seq, repeated rows and seq that another batch also delivered.
WITH per_batch AS (
    SELECT batch_id, count(*) AS n_rows, count(DISTINCT seq) AS n_distinct_seq FROM quotes GROUP BY batch_id
),
pairs AS (SELECT DISTINCT batch_id, seq FROM quotes),
shared AS (
    SELECT p.batch_id, count(*) AS n_shared_seq FROM pairs p
    WHERE EXISTS (SELECT 1 FROM pairs o WHERE o.seq = p.seq AND o.batch_id <> p.batch_id)
    GROUP BY p.batch_id
)
SELECT b.batch_id, b.n_rows, b.n_distinct_seq, b.n_rows - b.n_distinct_seq AS n_repeat_rows,
       coalesce(s.n_shared_seq, 0) AS n_shared_seq
FROM per_batch b LEFT JOIN shared s ON b.batch_id = s.batch_id
