-- Values outside the accepted lists (exact match; NULL passes).
SELECT 'stg_stocks' AS model, 'sector' AS column_name, sector AS value, CAST(count(*) AS BIGINT) AS occurrences FROM stocks WHERE sector IS NOT NULL AND sector NOT IN ('Technology', 'Finance', 'Healthcare', 'Energy', 'Consumer Discretionary', 'Consumer Staples') GROUP BY sector
UNION ALL
SELECT 'stg_stocks' AS model, 'exchange' AS column_name, exchange AS value, CAST(count(*) AS BIGINT) AS occurrences FROM stocks WHERE exchange IS NOT NULL AND exchange NOT IN ('NASDAQ', 'NYSE') GROUP BY exchange
UNION ALL
SELECT 'stg_accounts' AS model, 'account_type' AS column_name, account_type AS value, CAST(count(*) AS BIGINT) AS occurrences FROM accounts WHERE account_type IS NOT NULL AND account_type NOT IN ('individual', 'institutional') GROUP BY account_type
UNION ALL
SELECT 'stg_orders' AS model, 'order_type' AS column_name, order_type AS value, CAST(count(*) AS BIGINT) AS occurrences FROM stock_orders WHERE order_type IS NOT NULL AND order_type NOT IN ('buy', 'sell') GROUP BY order_type
UNION ALL
SELECT 'stg_orders' AS model, 'status' AS column_name, status AS value, CAST(count(*) AS BIGINT) AS occurrences FROM stock_orders WHERE status IS NOT NULL AND status NOT IN ('filled', 'cancelled', 'partial') GROUP BY status
UNION ALL
SELECT 'stg_trades' AS model, 'trade_type' AS column_name, trade_type AS value, CAST(count(*) AS BIGINT) AS occurrences FROM trades WHERE trade_type IS NOT NULL AND trade_type NOT IN ('buy', 'sell') GROUP BY trade_type
