-- Repeated non-NULL key values of the staging models.
SELECT 'stg_stocks' AS model, 'symbol' AS column_name, CAST(symbol AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS occurrences FROM stocks WHERE symbol IS NOT NULL GROUP BY symbol HAVING count(*) > 1
UNION ALL
SELECT 'stg_accounts' AS model, 'account_id' AS column_name, CAST(account_id AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS occurrences FROM accounts WHERE account_id IS NOT NULL GROUP BY account_id HAVING count(*) > 1
UNION ALL
SELECT 'stg_orders' AS model, 'order_id' AS column_name, CAST(order_id AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS occurrences FROM stock_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
UNION ALL
SELECT 'stg_trades' AS model, 'trade_id' AS column_name, CAST(trade_id AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS occurrences FROM trades WHERE trade_id IS NOT NULL GROUP BY trade_id HAVING count(*) > 1
UNION ALL
SELECT 'stg_daily_prices' AS model, 'price_id' AS column_name, CAST(id AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS occurrences FROM daily_prices WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
