-- The twenty most-ordered symbols (exact counts).
SELECT symbol, CAST(count(*) AS BIGINT) AS est_orders FROM stock_orders
WHERE symbol IS NOT NULL GROUP BY symbol ORDER BY est_orders DESC, symbol LIMIT 20
