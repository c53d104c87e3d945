-- Child values with no equal parent value, per foreign-key rule.
SELECT 'stg_orders' AS model, 'account_id' AS column_name, c.account_id AS value, CAST(count(*) AS BIGINT) AS occurrences FROM stock_orders c WHERE c.account_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM accounts p WHERE p.account_id = c.account_id) GROUP BY c.account_id
UNION ALL
SELECT 'stg_orders' AS model, 'symbol' AS column_name, c.symbol AS value, CAST(count(*) AS BIGINT) AS occurrences FROM stock_orders c WHERE c.symbol IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stocks p WHERE p.symbol = c.symbol) GROUP BY c.symbol
UNION ALL
SELECT 'stg_trades' AS model, 'order_id' AS column_name, c.order_id AS value, CAST(count(*) AS BIGINT) AS occurrences FROM trades c WHERE c.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stock_orders p WHERE p.order_id = c.order_id) GROUP BY c.order_id
UNION ALL
SELECT 'stg_trades' AS model, 'account_id' AS column_name, c.account_id AS value, CAST(count(*) AS BIGINT) AS occurrences FROM trades c WHERE c.account_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM accounts p WHERE p.account_id = c.account_id) GROUP BY c.account_id
UNION ALL
SELECT 'stg_trades' AS model, 'symbol' AS column_name, c.symbol AS value, CAST(count(*) AS BIGINT) AS occurrences FROM trades c WHERE c.symbol IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stocks p WHERE p.symbol = c.symbol) GROUP BY c.symbol
UNION ALL
SELECT 'stg_daily_prices' AS model, 'symbol' AS column_name, c.symbol AS value, CAST(count(*) AS BIGINT) AS occurrences FROM daily_prices c WHERE c.symbol IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stocks p WHERE p.symbol = c.symbol) GROUP BY c.symbol
