-- NULL counts of the 31 not-null rules of the staging suite.
SELECT 'stg_stocks' AS model, 'symbol' AS column_name, CAST(count(*) FILTER (WHERE symbol IS NULL) AS BIGINT) AS failures FROM stocks
UNION ALL
SELECT 'stg_stocks' AS model, 'company_name' AS column_name, CAST(count(*) FILTER (WHERE company_name IS NULL) AS BIGINT) AS failures FROM stocks
UNION ALL
SELECT 'stg_stocks' AS model, 'sector' AS column_name, CAST(count(*) FILTER (WHERE sector IS NULL) AS BIGINT) AS failures FROM stocks
UNION ALL
SELECT 'stg_stocks' AS model, 'exchange' AS column_name, CAST(count(*) FILTER (WHERE exchange IS NULL) AS BIGINT) AS failures FROM stocks
UNION ALL
SELECT 'stg_accounts' AS model, 'account_id' AS column_name, CAST(count(*) FILTER (WHERE account_id IS NULL) AS BIGINT) AS failures FROM accounts
UNION ALL
SELECT 'stg_accounts' AS model, 'user_name' AS column_name, CAST(count(*) FILTER (WHERE user_name IS NULL) AS BIGINT) AS failures FROM accounts
UNION ALL
SELECT 'stg_accounts' AS model, 'account_type' AS column_name, CAST(count(*) FILTER (WHERE account_type IS NULL) AS BIGINT) AS failures FROM accounts
UNION ALL
SELECT 'stg_accounts' AS model, 'balance' AS column_name, CAST(count(*) FILTER (WHERE balance IS NULL) AS BIGINT) AS failures FROM accounts
UNION ALL
SELECT 'stg_orders' AS model, 'order_id' AS column_name, CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS failures FROM stock_orders
UNION ALL
SELECT 'stg_orders' AS model, 'account_id' AS column_name, CAST(count(*) FILTER (WHERE account_id IS NULL) AS BIGINT) AS failures FROM stock_orders
UNION ALL
SELECT 'stg_orders' AS model, 'symbol' AS column_name, CAST(count(*) FILTER (WHERE symbol IS NULL) AS BIGINT) AS failures FROM stock_orders
UNION ALL
SELECT 'stg_orders' AS model, 'order_type' AS column_name, CAST(count(*) FILTER (WHERE order_type IS NULL) AS BIGINT) AS failures FROM stock_orders
UNION ALL
SELECT 'stg_orders' AS model, 'status' AS column_name, CAST(count(*) FILTER (WHERE status IS NULL) AS BIGINT) AS failures FROM stock_orders
UNION ALL
SELECT 'stg_orders' AS model, 'quantity' AS column_name, CAST(count(*) FILTER (WHERE quantity IS NULL) AS BIGINT) AS failures FROM stock_orders
UNION ALL
SELECT 'stg_orders' AS model, 'price' AS column_name, CAST(count(*) FILTER (WHERE price IS NULL) AS BIGINT) AS failures FROM stock_orders
UNION ALL
SELECT 'stg_trades' AS model, 'trade_id' AS column_name, CAST(count(*) FILTER (WHERE trade_id IS NULL) AS BIGINT) AS failures FROM trades
UNION ALL
SELECT 'stg_trades' AS model, 'order_id' AS column_name, CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS failures FROM trades
UNION ALL
SELECT 'stg_trades' AS model, 'account_id' AS column_name, CAST(count(*) FILTER (WHERE account_id IS NULL) AS BIGINT) AS failures FROM trades
UNION ALL
SELECT 'stg_trades' AS model, 'symbol' AS column_name, CAST(count(*) FILTER (WHERE symbol IS NULL) AS BIGINT) AS failures FROM trades
UNION ALL
SELECT 'stg_trades' AS model, 'trade_type' AS column_name, CAST(count(*) FILTER (WHERE trade_type IS NULL) AS BIGINT) AS failures FROM trades
UNION ALL
SELECT 'stg_trades' AS model, 'quantity' AS column_name, CAST(count(*) FILTER (WHERE quantity IS NULL) AS BIGINT) AS failures FROM trades
UNION ALL
SELECT 'stg_trades' AS model, 'price' AS column_name, CAST(count(*) FILTER (WHERE price IS NULL) AS BIGINT) AS failures FROM trades
UNION ALL
SELECT 'stg_trades' AS model, 'total_amount' AS column_name, CAST(count(*) FILTER (WHERE total_amount IS NULL) AS BIGINT) AS failures FROM trades
UNION ALL
SELECT 'stg_daily_prices' AS model, 'price_id' AS column_name, CAST(count(*) FILTER (WHERE id IS NULL) AS BIGINT) AS failures FROM daily_prices
UNION ALL
SELECT 'stg_daily_prices' AS model, 'symbol' AS column_name, CAST(count(*) FILTER (WHERE symbol IS NULL) AS BIGINT) AS failures FROM daily_prices
UNION ALL
SELECT 'stg_daily_prices' AS model, 'price_date' AS column_name, CAST(count(*) FILTER (WHERE price_date IS NULL) AS BIGINT) AS failures FROM daily_prices
UNION ALL
SELECT 'stg_daily_prices' AS model, 'open_price' AS column_name, CAST(count(*) FILTER (WHERE open_price IS NULL) AS BIGINT) AS failures FROM daily_prices
UNION ALL
SELECT 'stg_daily_prices' AS model, 'high_price' AS column_name, CAST(count(*) FILTER (WHERE high_price IS NULL) AS BIGINT) AS failures FROM daily_prices
UNION ALL
SELECT 'stg_daily_prices' AS model, 'low_price' AS column_name, CAST(count(*) FILTER (WHERE low_price IS NULL) AS BIGINT) AS failures FROM daily_prices
UNION ALL
SELECT 'stg_daily_prices' AS model, 'close_price' AS column_name, CAST(count(*) FILTER (WHERE close_price IS NULL) AS BIGINT) AS failures FROM daily_prices
UNION ALL
SELECT 'stg_daily_prices' AS model, 'volume' AS column_name, CAST(count(*) FILTER (WHERE volume IS NULL) AS BIGINT) AS failures FROM daily_prices
