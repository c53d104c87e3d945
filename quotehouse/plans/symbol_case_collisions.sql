WITH u AS (SELECT 'stock_orders' AS table_name, symbol FROM stock_orders
           UNION ALL SELECT 'trades', symbol FROM trades
           UNION ALL SELECT 'quote_responses', symbol FROM quote_responses)
SELECT table_name, u.symbol, s.symbol AS listed_symbol, count(*) AS occurrences
FROM u JOIN stocks s ON upper(trim(u.symbol, E' \t\r\n')) = upper(trim(s.symbol, E' \t\r\n'))
WHERE u.symbol NOT IN (SELECT symbol FROM stocks)
GROUP BY ALL
