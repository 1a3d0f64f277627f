-- Each load batch's reported row count against the quote rows that landed with its id.
SELECT b.batch_id, b.status, b.rows_reported,
       coalesce(l.n, 0) AS rows_landed,
       CASE WHEN b.rows_reported IS NOT NULL THEN b.rows_reported = coalesce(l.n, 0) END AS matches,
       b.retry_of,
       EXISTS (SELECT 1 FROM load_batches o WHERE o.retry_of = b.batch_id AND o.batch_id <> b.batch_id) AS is_retried
FROM load_batches b
LEFT JOIN (SELECT batch_id, count(*) AS n FROM quotes GROUP BY batch_id) l ON b.batch_id = l.batch_id
