-- Long (request_id, symbol, date, close) rows from the per-ticker close struct.
SELECT request_id, symbol, date, close FROM (
    SELECT request_id, 'AUF1' AS symbol, CAST(bar_date AS DATE) AS date, close.auf1 AS close FROM basket_bars
    UNION ALL SELECT request_id, 'AGF1', CAST(bar_date AS DATE), close.agf1 FROM basket_bars
    UNION ALL SELECT request_id, 'PTF1', CAST(bar_date AS DATE), close.ptf1 FROM basket_bars
    UNION ALL SELECT request_id, 'PDF1', CAST(bar_date AS DATE), close.pdf1 FROM basket_bars
) WHERE close IS NOT NULL
