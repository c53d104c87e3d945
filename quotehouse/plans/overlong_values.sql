-- Text values longer than their declared length, once per table, column and row key.
SELECT DISTINCT 'stocks' AS table_name, 'symbol' AS column_name, symbol AS row_key, CAST(length(symbol) AS INTEGER) AS length FROM stocks WHERE length(symbol) > 10
UNION ALL
SELECT DISTINCT 'stocks' AS table_name, 'company_name' AS column_name, symbol AS row_key, CAST(length(company_name) AS INTEGER) AS length FROM stocks WHERE length(company_name) > 100
UNION ALL
SELECT DISTINCT 'stocks' AS table_name, 'sector' AS column_name, symbol AS row_key, CAST(length(sector) AS INTEGER) AS length FROM stocks WHERE length(sector) > 50
UNION ALL
SELECT DISTINCT 'stocks' AS table_name, 'exchange' AS column_name, symbol AS row_key, CAST(length(exchange) AS INTEGER) AS length FROM stocks WHERE length(exchange) > 20
UNION ALL
SELECT DISTINCT 'accounts' AS table_name, 'account_id' AS column_name, account_id AS row_key, CAST(length(account_id) AS INTEGER) AS length FROM accounts WHERE length(account_id) > 20
UNION ALL
SELECT DISTINCT 'accounts' AS table_name, 'user_name' AS column_name, account_id AS row_key, CAST(length(user_name) AS INTEGER) AS length FROM accounts WHERE length(user_name) > 100
UNION ALL
SELECT DISTINCT 'accounts' AS table_name, 'email' AS column_name, account_id AS row_key, CAST(length(email) AS INTEGER) AS length FROM accounts WHERE length(email) > 100
UNION ALL
SELECT DISTINCT 'accounts' AS table_name, 'account_type' AS column_name, account_id AS row_key, CAST(length(account_type) AS INTEGER) AS length FROM accounts WHERE length(account_type) > 20
UNION ALL
SELECT DISTINCT 'stock_orders' AS table_name, 'order_id' AS column_name, order_id AS row_key, CAST(length(order_id) AS INTEGER) AS length FROM stock_orders WHERE length(order_id) > 20
UNION ALL
SELECT DISTINCT 'stock_orders' AS table_name, 'account_id' AS column_name, order_id AS row_key, CAST(length(account_id) AS INTEGER) AS length FROM stock_orders WHERE length(account_id) > 20
UNION ALL
SELECT DISTINCT 'stock_orders' AS table_name, 'symbol' AS column_name, order_id AS row_key, CAST(length(symbol) AS INTEGER) AS length FROM stock_orders WHERE length(symbol) > 10
UNION ALL
SELECT DISTINCT 'stock_orders' AS table_name, 'order_type' AS column_name, order_id AS row_key, CAST(length(order_type) AS INTEGER) AS length FROM stock_orders WHERE length(order_type) > 10
UNION ALL
SELECT DISTINCT 'stock_orders' AS table_name, 'status' AS column_name, order_id AS row_key, CAST(length(status) AS INTEGER) AS length FROM stock_orders WHERE length(status) > 20
UNION ALL
SELECT DISTINCT 'trades' AS table_name, 'trade_id' AS column_name, trade_id AS row_key, CAST(length(trade_id) AS INTEGER) AS length FROM trades WHERE length(trade_id) > 20
UNION ALL
SELECT DISTINCT 'trades' AS table_name, 'order_id' AS column_name, trade_id AS row_key, CAST(length(order_id) AS INTEGER) AS length FROM trades WHERE length(order_id) > 20
UNION ALL
SELECT DISTINCT 'trades' AS table_name, 'account_id' AS column_name, trade_id AS row_key, CAST(length(account_id) AS INTEGER) AS length FROM trades WHERE length(account_id) > 20
UNION ALL
SELECT DISTINCT 'trades' AS table_name, 'symbol' AS column_name, trade_id AS row_key, CAST(length(symbol) AS INTEGER) AS length FROM trades WHERE length(symbol) > 10
UNION ALL
SELECT DISTINCT 'trades' AS table_name, 'trade_type' AS column_name, trade_id AS row_key, CAST(length(trade_type) AS INTEGER) AS length FROM trades WHERE length(trade_type) > 10
