WITH s AS (SELECT *, len(company_name) > 100 OR coalesce(len(sector) > 50, false)
                  OR coalesce(len(exchange) > 20, false) OR len(symbol) > 10 AS bad FROM stocks),
a AS (SELECT *, len(account_id) > 20 OR len(user_name) > 100 OR coalesce(len(email) > 100, false)
             OR coalesce(len(account_type) > 20, false) AS bad FROM accounts),
o AS (SELECT *, len(order_id) > 20 OR coalesce(len(order_type) > 10, false)
             OR coalesce(len(status) > 20, false)
             OR (account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM a WHERE NOT bad))
             OR (symbol IS NOT NULL AND symbol NOT IN (SELECT symbol FROM s WHERE NOT bad)) AS bad
      FROM (SELECT DISTINCT * FROM stock_orders)),
t AS (SELECT *, len(trade_id) > 20 OR coalesce(len(trade_type) > 10, false)
             OR (order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM o WHERE NOT bad))
             OR (account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM a WHERE NOT bad))
             OR (symbol IS NOT NULL AND symbol NOT IN (SELECT symbol FROM s WHERE NOT bad)) AS bad
      FROM (SELECT DISTINCT * FROM trades)),
p AS (SELECT *, symbol NOT IN (SELECT symbol FROM s WHERE NOT bad) AS bad FROM daily_prices),
n AS (SELECT 'stocks' AS table_name, (SELECT count(*) FROM stocks) AS rows_read,
             count(*) FILTER (NOT bad) AS rows_loaded, count(*) FILTER (bad) AS rows_rejected FROM s
      UNION ALL SELECT 'accounts', (SELECT count(*) FROM accounts), count(*) FILTER (NOT bad),
             count(*) FILTER (bad) FROM a
      UNION ALL SELECT 'stock_orders', (SELECT count(*) FROM stock_orders), count(*) FILTER (NOT bad),
             count(*) FILTER (bad) FROM o
      UNION ALL SELECT 'trades', (SELECT count(*) FROM trades), count(*) FILTER (NOT bad),
             count(*) FILTER (bad) FROM t
      UNION ALL SELECT 'daily_prices', (SELECT count(*) FROM daily_prices),
             count(DISTINCT (symbol, price_date)) FILTER (NOT bad), count(*) FILTER (bad) FROM p)
SELECT *, rows_read - rows_loaded - rows_rejected AS rows_skipped FROM n
