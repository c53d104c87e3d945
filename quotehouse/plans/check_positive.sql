-- Zero-or-negative counts of the 12 positive rules of the staging suite.
SELECT 'stg_accounts' AS model, 'balance' AS column_name, CAST(count(*) FILTER (WHERE balance <= 0) AS BIGINT) AS failures FROM accounts
UNION ALL
SELECT 'stg_orders' AS model, 'quantity' AS column_name, CAST(count(*) FILTER (WHERE quantity <= 0) AS BIGINT) AS failures FROM stock_orders
UNION ALL
SELECT 'stg_orders' AS model, 'price' AS column_name, CAST(count(*) FILTER (WHERE price <= 0) AS BIGINT) AS failures FROM stock_orders
UNION ALL
SELECT 'stg_orders' AS model, 'order_amount' AS column_name, CAST(count(*) FILTER (WHERE quantity * price <= 0) AS BIGINT) AS failures FROM stock_orders
UNION ALL
SELECT 'stg_trades' AS model, 'quantity' AS column_name, CAST(count(*) FILTER (WHERE quantity <= 0) AS BIGINT) AS failures FROM trades
UNION ALL
SELECT 'stg_trades' AS model, 'price' AS column_name, CAST(count(*) FILTER (WHERE price <= 0) AS BIGINT) AS failures FROM trades
UNION ALL
SELECT 'stg_trades' AS model, 'total_amount' AS column_name, CAST(count(*) FILTER (WHERE total_amount <= 0) AS BIGINT) AS failures FROM trades
UNION ALL
SELECT 'stg_daily_prices' AS model, 'open_price' AS column_name, CAST(count(*) FILTER (WHERE open_price <= 0) AS BIGINT) AS failures FROM daily_prices
UNION ALL
SELECT 'stg_daily_prices' AS model, 'high_price' AS column_name, CAST(count(*) FILTER (WHERE high_price <= 0) AS BIGINT) AS failures FROM daily_prices
UNION ALL
SELECT 'stg_daily_prices' AS model, 'low_price' AS column_name, CAST(count(*) FILTER (WHERE low_price <= 0) AS BIGINT) AS failures FROM daily_prices
UNION ALL
SELECT 'stg_daily_prices' AS model, 'close_price' AS column_name, CAST(count(*) FILTER (WHERE close_price <= 0) AS BIGINT) AS failures FROM daily_prices
UNION ALL
SELECT 'stg_daily_prices' AS model, 'volume' AS column_name, CAST(count(*) FILTER (WHERE volume <= 0) AS BIGINT) AS failures FROM daily_prices
