-- The staging report; the mart report follows only when every staging rule passed.
WITH staged AS (SELECT model, check_name, column_name, failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM (
SELECT 0 AS rule_no, 'stg_stocks' AS model, 'unique' AS check_name, 'symbol' AS column_name, CAST((SELECT count(*) FROM (SELECT symbol FROM stocks x WHERE symbol IS NOT NULL GROUP BY symbol HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 1 AS rule_no, 'stg_stocks' AS model, 'not_null' AS check_name, 'symbol' AS column_name, CAST((SELECT count(*) FILTER (WHERE symbol IS NULL) FROM stocks x) AS BIGINT) AS failures
UNION ALL
SELECT 2 AS rule_no, 'stg_stocks' AS model, 'not_null' AS check_name, 'company_name' AS column_name, CAST((SELECT count(*) FILTER (WHERE company_name IS NULL) FROM stocks x) AS BIGINT) AS failures
UNION ALL
SELECT 3 AS rule_no, 'stg_stocks' AS model, 'not_null' AS check_name, 'sector' AS column_name, CAST((SELECT count(*) FILTER (WHERE sector IS NULL) FROM stocks x) AS BIGINT) AS failures
UNION ALL
SELECT 4 AS rule_no, 'stg_stocks' AS model, 'not_null' AS check_name, 'exchange' AS column_name, CAST((SELECT count(*) FILTER (WHERE exchange IS NULL) FROM stocks x) AS BIGINT) AS failures
UNION ALL
SELECT 5 AS rule_no, 'stg_stocks' AS model, 'accepted_values' AS check_name, 'sector' AS column_name, CAST((SELECT count(DISTINCT sector) FROM stocks x WHERE sector IS NOT NULL AND sector NOT IN ('Technology', 'Finance', 'Healthcare', 'Energy', 'Consumer Discretionary', 'Consumer Staples')) AS BIGINT) AS failures
UNION ALL
SELECT 6 AS rule_no, 'stg_stocks' AS model, 'accepted_values' AS check_name, 'exchange' AS column_name, CAST((SELECT count(DISTINCT exchange) FROM stocks x WHERE exchange IS NOT NULL AND exchange NOT IN ('NASDAQ', 'NYSE')) AS BIGINT) AS failures
UNION ALL
SELECT 7 AS rule_no, 'stg_accounts' AS model, 'unique' AS check_name, 'account_id' AS column_name, CAST((SELECT count(*) FROM (SELECT account_id FROM accounts x WHERE account_id IS NOT NULL GROUP BY account_id HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 8 AS rule_no, 'stg_accounts' AS model, 'not_null' AS check_name, 'account_id' AS column_name, CAST((SELECT count(*) FILTER (WHERE account_id IS NULL) FROM accounts x) AS BIGINT) AS failures
UNION ALL
SELECT 9 AS rule_no, 'stg_accounts' AS model, 'not_null' AS check_name, 'user_name' AS column_name, CAST((SELECT count(*) FILTER (WHERE user_name IS NULL) FROM accounts x) AS BIGINT) AS failures
UNION ALL
SELECT 10 AS rule_no, 'stg_accounts' AS model, 'not_null' AS check_name, 'account_type' AS column_name, CAST((SELECT count(*) FILTER (WHERE account_type IS NULL) FROM accounts x) AS BIGINT) AS failures
UNION ALL
SELECT 11 AS rule_no, 'stg_accounts' AS model, 'not_null' AS check_name, 'balance' AS column_name, CAST((SELECT count(*) FILTER (WHERE balance IS NULL) FROM accounts x) AS BIGINT) AS failures
UNION ALL
SELECT 12 AS rule_no, 'stg_accounts' AS model, 'accepted_values' AS check_name, 'account_type' AS column_name, CAST((SELECT count(DISTINCT account_type) FROM accounts x WHERE account_type IS NOT NULL AND account_type NOT IN ('individual', 'institutional')) AS BIGINT) AS failures
UNION ALL
SELECT 13 AS rule_no, 'stg_accounts' AS model, 'positive' AS check_name, 'balance' AS column_name, CAST((SELECT count(*) FILTER (WHERE balance <= 0) FROM accounts x) AS BIGINT) AS failures
UNION ALL
SELECT 14 AS rule_no, 'stg_orders' AS model, 'unique' AS check_name, 'order_id' AS column_name, CAST((SELECT count(*) FROM (SELECT order_id FROM (SELECT order_id, account_id, symbol, order_type, quantity, price,
       CAST(quantity * price AS DECIMAL(21, 2)) AS order_amount, status, created_at
FROM stock_orders) x WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 15 AS rule_no, 'stg_orders' AS model, 'not_null' AS check_name, 'order_id' AS column_name, CAST((SELECT count(*) FILTER (WHERE order_id IS NULL) FROM (SELECT order_id, account_id, symbol, order_type, quantity, price,
       CAST(quantity * price AS DECIMAL(21, 2)) AS order_amount, status, created_at
FROM stock_orders) x) AS BIGINT) AS failures
UNION ALL
SELECT 16 AS rule_no, 'stg_orders' AS model, 'not_null' AS check_name, 'account_id' AS column_name, CAST((SELECT count(*) FILTER (WHERE account_id IS NULL) FROM (SELECT order_id, account_id, symbol, order_type, quantity, price,
       CAST(quantity * price AS DECIMAL(21, 2)) AS order_amount, status, created_at
FROM stock_orders) x) AS BIGINT) AS failures
UNION ALL
SELECT 17 AS rule_no, 'stg_orders' AS model, 'not_null' AS check_name, 'symbol' AS column_name, CAST((SELECT count(*) FILTER (WHERE symbol IS NULL) FROM (SELECT order_id, account_id, symbol, order_type, quantity, price,
       CAST(quantity * price AS DECIMAL(21, 2)) AS order_amount, status, created_at
FROM stock_orders) x) AS BIGINT) AS failures
UNION ALL
SELECT 18 AS rule_no, 'stg_orders' AS model, 'not_null' AS check_name, 'order_type' AS column_name, CAST((SELECT count(*) FILTER (WHERE order_type IS NULL) FROM (SELECT order_id, account_id, symbol, order_type, quantity, price,
       CAST(quantity * price AS DECIMAL(21, 2)) AS order_amount, status, created_at
FROM stock_orders) x) AS BIGINT) AS failures
UNION ALL
SELECT 19 AS rule_no, 'stg_orders' AS model, 'not_null' AS check_name, 'status' AS column_name, CAST((SELECT count(*) FILTER (WHERE status IS NULL) FROM (SELECT order_id, account_id, symbol, order_type, quantity, price,
       CAST(quantity * price AS DECIMAL(21, 2)) AS order_amount, status, created_at
FROM stock_orders) x) AS BIGINT) AS failures
UNION ALL
SELECT 20 AS rule_no, 'stg_orders' AS model, 'not_null' AS check_name, 'quantity' AS column_name, CAST((SELECT count(*) FILTER (WHERE quantity IS NULL) FROM (SELECT order_id, account_id, symbol, order_type, quantity, price,
       CAST(quantity * price AS DECIMAL(21, 2)) AS order_amount, status, created_at
FROM stock_orders) x) AS BIGINT) AS failures
UNION ALL
SELECT 21 AS rule_no, 'stg_orders' AS model, 'not_null' AS check_name, 'price' AS column_name, CAST((SELECT count(*) FILTER (WHERE price IS NULL) FROM (SELECT order_id, account_id, symbol, order_type, quantity, price,
       CAST(quantity * price AS DECIMAL(21, 2)) AS order_amount, status, created_at
FROM stock_orders) x) AS BIGINT) AS failures
UNION ALL
SELECT 22 AS rule_no, 'stg_orders' AS model, 'accepted_values' AS check_name, 'order_type' AS column_name, CAST((SELECT count(DISTINCT order_type) FROM (SELECT order_id, account_id, symbol, order_type, quantity, price,
       CAST(quantity * price AS DECIMAL(21, 2)) AS order_amount, status, created_at
FROM stock_orders) x WHERE order_type IS NOT NULL AND order_type NOT IN ('buy', 'sell')) AS BIGINT) AS failures
UNION ALL
SELECT 23 AS rule_no, 'stg_orders' AS model, 'accepted_values' AS check_name, 'status' AS column_name, CAST((SELECT count(DISTINCT status) FROM (SELECT order_id, account_id, symbol, order_type, quantity, price,
       CAST(quantity * price AS DECIMAL(21, 2)) AS order_amount, status, created_at
FROM stock_orders) x WHERE status IS NOT NULL AND status NOT IN ('filled', 'cancelled', 'partial')) AS BIGINT) AS failures
UNION ALL
SELECT 24 AS rule_no, 'stg_orders' AS model, 'relationships' AS check_name, 'account_id' AS column_name, CAST((SELECT count(*) FROM (SELECT order_id, account_id, symbol, order_type, quantity, price,
       CAST(quantity * price AS DECIMAL(21, 2)) AS order_amount, status, created_at
FROM stock_orders) x WHERE x.account_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM accounts p WHERE p.account_id = x.account_id)) AS BIGINT) AS failures
UNION ALL
SELECT 25 AS rule_no, 'stg_orders' AS model, 'relationships' AS check_name, 'symbol' AS column_name, CAST((SELECT count(*) FROM (SELECT order_id, account_id, symbol, order_type, quantity, price,
       CAST(quantity * price AS DECIMAL(21, 2)) AS order_amount, status, created_at
FROM stock_orders) x WHERE x.symbol IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stocks p WHERE p.symbol = x.symbol)) AS BIGINT) AS failures
UNION ALL
SELECT 26 AS rule_no, 'stg_orders' AS model, 'positive' AS check_name, 'quantity' AS column_name, CAST((SELECT count(*) FILTER (WHERE quantity <= 0) FROM (SELECT order_id, account_id, symbol, order_type, quantity, price,
       CAST(quantity * price AS DECIMAL(21, 2)) AS order_amount, status, created_at
FROM stock_orders) x) AS BIGINT) AS failures
UNION ALL
SELECT 27 AS rule_no, 'stg_orders' AS model, 'positive' AS check_name, 'price' AS column_name, CAST((SELECT count(*) FILTER (WHERE price <= 0) FROM (SELECT order_id, account_id, symbol, order_type, quantity, price,
       CAST(quantity * price AS DECIMAL(21, 2)) AS order_amount, status, created_at
FROM stock_orders) x) AS BIGINT) AS failures
UNION ALL
SELECT 28 AS rule_no, 'stg_orders' AS model, 'positive' AS check_name, 'order_amount' AS column_name, CAST((SELECT count(*) FILTER (WHERE order_amount <= 0) FROM (SELECT order_id, account_id, symbol, order_type, quantity, price,
       CAST(quantity * price AS DECIMAL(21, 2)) AS order_amount, status, created_at
FROM stock_orders) x) AS BIGINT) AS failures
UNION ALL
SELECT 29 AS rule_no, 'stg_trades' AS model, 'unique' AS check_name, 'trade_id' AS column_name, CAST((SELECT count(*) FROM (SELECT trade_id FROM trades x WHERE trade_id IS NOT NULL GROUP BY trade_id HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 30 AS rule_no, 'stg_trades' AS model, 'not_null' AS check_name, 'trade_id' AS column_name, CAST((SELECT count(*) FILTER (WHERE trade_id IS NULL) FROM trades x) AS BIGINT) AS failures
UNION ALL
SELECT 31 AS rule_no, 'stg_trades' AS model, 'not_null' AS check_name, 'order_id' AS column_name, CAST((SELECT count(*) FILTER (WHERE order_id IS NULL) FROM trades x) AS BIGINT) AS failures
UNION ALL
SELECT 32 AS rule_no, 'stg_trades' AS model, 'not_null' AS check_name, 'account_id' AS column_name, CAST((SELECT count(*) FILTER (WHERE account_id IS NULL) FROM trades x) AS BIGINT) AS failures
UNION ALL
SELECT 33 AS rule_no, 'stg_trades' AS model, 'not_null' AS check_name, 'symbol' AS column_name, CAST((SELECT count(*) FILTER (WHERE symbol IS NULL) FROM trades x) AS BIGINT) AS failures
UNION ALL
SELECT 34 AS rule_no, 'stg_trades' AS model, 'not_null' AS check_name, 'trade_type' AS column_name, CAST((SELECT count(*) FILTER (WHERE trade_type IS NULL) FROM trades x) AS BIGINT) AS failures
UNION ALL
SELECT 35 AS rule_no, 'stg_trades' AS model, 'not_null' AS check_name, 'quantity' AS column_name, CAST((SELECT count(*) FILTER (WHERE quantity IS NULL) FROM trades x) AS BIGINT) AS failures
UNION ALL
SELECT 36 AS rule_no, 'stg_trades' AS model, 'not_null' AS check_name, 'price' AS column_name, CAST((SELECT count(*) FILTER (WHERE price IS NULL) FROM trades x) AS BIGINT) AS failures
UNION ALL
SELECT 37 AS rule_no, 'stg_trades' AS model, 'not_null' AS check_name, 'total_amount' AS column_name, CAST((SELECT count(*) FILTER (WHERE total_amount IS NULL) FROM trades x) AS BIGINT) AS failures
UNION ALL
SELECT 38 AS rule_no, 'stg_trades' AS model, 'accepted_values' AS check_name, 'trade_type' AS column_name, CAST((SELECT count(DISTINCT trade_type) FROM trades x WHERE trade_type IS NOT NULL AND trade_type NOT IN ('buy', 'sell')) AS BIGINT) AS failures
UNION ALL
SELECT 39 AS rule_no, 'stg_trades' AS model, 'relationships' AS check_name, 'order_id' AS column_name, CAST((SELECT count(*) FROM trades x WHERE x.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM (SELECT order_id, account_id, symbol, order_type, quantity, price,
       CAST(quantity * price AS DECIMAL(21, 2)) AS order_amount, status, created_at
FROM stock_orders) p WHERE p.order_id = x.order_id)) AS BIGINT) AS failures
UNION ALL
SELECT 40 AS rule_no, 'stg_trades' AS model, 'relationships' AS check_name, 'account_id' AS column_name, CAST((SELECT count(*) FROM trades x WHERE x.account_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM accounts p WHERE p.account_id = x.account_id)) AS BIGINT) AS failures
UNION ALL
SELECT 41 AS rule_no, 'stg_trades' AS model, 'relationships' AS check_name, 'symbol' AS column_name, CAST((SELECT count(*) FROM trades x WHERE x.symbol IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stocks p WHERE p.symbol = x.symbol)) AS BIGINT) AS failures
UNION ALL
SELECT 42 AS rule_no, 'stg_trades' AS model, 'positive' AS check_name, 'quantity' AS column_name, CAST((SELECT count(*) FILTER (WHERE quantity <= 0) FROM trades x) AS BIGINT) AS failures
UNION ALL
SELECT 43 AS rule_no, 'stg_trades' AS model, 'positive' AS check_name, 'price' AS column_name, CAST((SELECT count(*) FILTER (WHERE price <= 0) FROM trades x) AS BIGINT) AS failures
UNION ALL
SELECT 44 AS rule_no, 'stg_trades' AS model, 'positive' AS check_name, 'total_amount' AS column_name, CAST((SELECT count(*) FILTER (WHERE total_amount <= 0) FROM trades x) AS BIGINT) AS failures
UNION ALL
SELECT 45 AS rule_no, 'stg_daily_prices' AS model, 'unique' AS check_name, 'price_id' AS column_name, CAST((SELECT count(*) FROM (SELECT price_id FROM (SELECT price_id, symbol, price_date, open_price, high_price, low_price, close_price, volume,
       price_change,
       CASE WHEN d IS NULL OR d = 0 OR n IS NULL THEN NULL
            ELSE CAST(CAST(sign(n) * sign(d) * ((2 * abs(n) + abs(d)) // (2 * abs(d))) AS DECIMAL(38, 0))
                      * 0.0001 AS DECIMAL(20, 4)) END AS price_change_pct,
       created_at
FROM (
  SELECT id AS price_id, symbol, price_date, open_price, high_price, low_price, close_price,
         volume, CAST(close_price - open_price AS DECIMAL(11, 2)) AS price_change,
         CAST(round((close_price - open_price) * 100) AS HUGEINT) * 1000000 AS n,
         CAST(round(open_price * 100) AS HUGEINT) AS d,
         created_at
  FROM daily_prices
)) x WHERE price_id IS NOT NULL GROUP BY price_id HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 46 AS rule_no, 'stg_daily_prices' AS model, 'not_null' AS check_name, 'price_id' AS column_name, CAST((SELECT count(*) FILTER (WHERE price_id IS NULL) FROM (SELECT price_id, symbol, price_date, open_price, high_price, low_price, close_price, volume,
       price_change,
       CASE WHEN d IS NULL OR d = 0 OR n IS NULL THEN NULL
            ELSE CAST(CAST(sign(n) * sign(d) * ((2 * abs(n) + abs(d)) // (2 * abs(d))) AS DECIMAL(38, 0))
                      * 0.0001 AS DECIMAL(20, 4)) END AS price_change_pct,
       created_at
FROM (
  SELECT id AS price_id, symbol, price_date, open_price, high_price, low_price, close_price,
         volume, CAST(close_price - open_price AS DECIMAL(11, 2)) AS price_change,
         CAST(round((close_price - open_price) * 100) AS HUGEINT) * 1000000 AS n,
         CAST(round(open_price * 100) AS HUGEINT) AS d,
         created_at
  FROM daily_prices
)) x) AS BIGINT) AS failures
UNION ALL
SELECT 47 AS rule_no, 'stg_daily_prices' AS model, 'not_null' AS check_name, 'symbol' AS column_name, CAST((SELECT count(*) FILTER (WHERE symbol IS NULL) FROM (SELECT price_id, symbol, price_date, open_price, high_price, low_price, close_price, volume,
       price_change,
       CASE WHEN d IS NULL OR d = 0 OR n IS NULL THEN NULL
            ELSE CAST(CAST(sign(n) * sign(d) * ((2 * abs(n) + abs(d)) // (2 * abs(d))) AS DECIMAL(38, 0))
                      * 0.0001 AS DECIMAL(20, 4)) END AS price_change_pct,
       created_at
FROM (
  SELECT id AS price_id, symbol, price_date, open_price, high_price, low_price, close_price,
         volume, CAST(close_price - open_price AS DECIMAL(11, 2)) AS price_change,
         CAST(round((close_price - open_price) * 100) AS HUGEINT) * 1000000 AS n,
         CAST(round(open_price * 100) AS HUGEINT) AS d,
         created_at
  FROM daily_prices
)) x) AS BIGINT) AS failures
UNION ALL
SELECT 48 AS rule_no, 'stg_daily_prices' AS model, 'not_null' AS check_name, 'price_date' AS column_name, CAST((SELECT count(*) FILTER (WHERE price_date IS NULL) FROM (SELECT price_id, symbol, price_date, open_price, high_price, low_price, close_price, volume,
       price_change,
       CASE WHEN d IS NULL OR d = 0 OR n IS NULL THEN NULL
            ELSE CAST(CAST(sign(n) * sign(d) * ((2 * abs(n) + abs(d)) // (2 * abs(d))) AS DECIMAL(38, 0))
                      * 0.0001 AS DECIMAL(20, 4)) END AS price_change_pct,
       created_at
FROM (
  SELECT id AS price_id, symbol, price_date, open_price, high_price, low_price, close_price,
         volume, CAST(close_price - open_price AS DECIMAL(11, 2)) AS price_change,
         CAST(round((close_price - open_price) * 100) AS HUGEINT) * 1000000 AS n,
         CAST(round(open_price * 100) AS HUGEINT) AS d,
         created_at
  FROM daily_prices
)) x) AS BIGINT) AS failures
UNION ALL
SELECT 49 AS rule_no, 'stg_daily_prices' AS model, 'not_null' AS check_name, 'open_price' AS column_name, CAST((SELECT count(*) FILTER (WHERE open_price IS NULL) FROM (SELECT price_id, symbol, price_date, open_price, high_price, low_price, close_price, volume,
       price_change,
       CASE WHEN d IS NULL OR d = 0 OR n IS NULL THEN NULL
            ELSE CAST(CAST(sign(n) * sign(d) * ((2 * abs(n) + abs(d)) // (2 * abs(d))) AS DECIMAL(38, 0))
                      * 0.0001 AS DECIMAL(20, 4)) END AS price_change_pct,
       created_at
FROM (
  SELECT id AS price_id, symbol, price_date, open_price, high_price, low_price, close_price,
         volume, CAST(close_price - open_price AS DECIMAL(11, 2)) AS price_change,
         CAST(round((close_price - open_price) * 100) AS HUGEINT) * 1000000 AS n,
         CAST(round(open_price * 100) AS HUGEINT) AS d,
         created_at
  FROM daily_prices
)) x) AS BIGINT) AS failures
UNION ALL
SELECT 50 AS rule_no, 'stg_daily_prices' AS model, 'not_null' AS check_name, 'high_price' AS column_name, CAST((SELECT count(*) FILTER (WHERE high_price IS NULL) FROM (SELECT price_id, symbol, price_date, open_price, high_price, low_price, close_price, volume,
       price_change,
       CASE WHEN d IS NULL OR d = 0 OR n IS NULL THEN NULL
            ELSE CAST(CAST(sign(n) * sign(d) * ((2 * abs(n) + abs(d)) // (2 * abs(d))) AS DECIMAL(38, 0))
                      * 0.0001 AS DECIMAL(20, 4)) END AS price_change_pct,
       created_at
FROM (
  SELECT id AS price_id, symbol, price_date, open_price, high_price, low_price, close_price,
         volume, CAST(close_price - open_price AS DECIMAL(11, 2)) AS price_change,
         CAST(round((close_price - open_price) * 100) AS HUGEINT) * 1000000 AS n,
         CAST(round(open_price * 100) AS HUGEINT) AS d,
         created_at
  FROM daily_prices
)) x) AS BIGINT) AS failures
UNION ALL
SELECT 51 AS rule_no, 'stg_daily_prices' AS model, 'not_null' AS check_name, 'low_price' AS column_name, CAST((SELECT count(*) FILTER (WHERE low_price IS NULL) FROM (SELECT price_id, symbol, price_date, open_price, high_price, low_price, close_price, volume,
       price_change,
       CASE WHEN d IS NULL OR d = 0 OR n IS NULL THEN NULL
            ELSE CAST(CAST(sign(n) * sign(d) * ((2 * abs(n) + abs(d)) // (2 * abs(d))) AS DECIMAL(38, 0))
                      * 0.0001 AS DECIMAL(20, 4)) END AS price_change_pct,
       created_at
FROM (
  SELECT id AS price_id, symbol, price_date, open_price, high_price, low_price, close_price,
         volume, CAST(close_price - open_price AS DECIMAL(11, 2)) AS price_change,
         CAST(round((close_price - open_price) * 100) AS HUGEINT) * 1000000 AS n,
         CAST(round(open_price * 100) AS HUGEINT) AS d,
         created_at
  FROM daily_prices
)) x) AS BIGINT) AS failures
UNION ALL
SELECT 52 AS rule_no, 'stg_daily_prices' AS model, 'not_null' AS check_name, 'close_price' AS column_name, CAST((SELECT count(*) FILTER (WHERE close_price IS NULL) FROM (SELECT price_id, symbol, price_date, open_price, high_price, low_price, close_price, volume,
       price_change,
       CASE WHEN d IS NULL OR d = 0 OR n IS NULL THEN NULL
            ELSE CAST(CAST(sign(n) * sign(d) * ((2 * abs(n) + abs(d)) // (2 * abs(d))) AS DECIMAL(38, 0))
                      * 0.0001 AS DECIMAL(20, 4)) END AS price_change_pct,
       created_at
FROM (
  SELECT id AS price_id, symbol, price_date, open_price, high_price, low_price, close_price,
         volume, CAST(close_price - open_price AS DECIMAL(11, 2)) AS price_change,
         CAST(round((close_price - open_price) * 100) AS HUGEINT) * 1000000 AS n,
         CAST(round(open_price * 100) AS HUGEINT) AS d,
         created_at
  FROM daily_prices
)) x) AS BIGINT) AS failures
UNION ALL
SELECT 53 AS rule_no, 'stg_daily_prices' AS model, 'not_null' AS check_name, 'volume' AS column_name, CAST((SELECT count(*) FILTER (WHERE volume IS NULL) FROM (SELECT price_id, symbol, price_date, open_price, high_price, low_price, close_price, volume,
       price_change,
       CASE WHEN d IS NULL OR d = 0 OR n IS NULL THEN NULL
            ELSE CAST(CAST(sign(n) * sign(d) * ((2 * abs(n) + abs(d)) // (2 * abs(d))) AS DECIMAL(38, 0))
                      * 0.0001 AS DECIMAL(20, 4)) END AS price_change_pct,
       created_at
FROM (
  SELECT id AS price_id, symbol, price_date, open_price, high_price, low_price, close_price,
         volume, CAST(close_price - open_price AS DECIMAL(11, 2)) AS price_change,
         CAST(round((close_price - open_price) * 100) AS HUGEINT) * 1000000 AS n,
         CAST(round(open_price * 100) AS HUGEINT) AS d,
         created_at
  FROM daily_prices
)) x) AS BIGINT) AS failures
UNION ALL
SELECT 54 AS rule_no, 'stg_daily_prices' AS model, 'relationships' AS check_name, 'symbol' AS column_name, CAST((SELECT count(*) FROM (SELECT price_id, symbol, price_date, open_price, high_price, low_price, close_price, volume,
       price_change,
       CASE WHEN d IS NULL OR d = 0 OR n IS NULL THEN NULL
            ELSE CAST(CAST(sign(n) * sign(d) * ((2 * abs(n) + abs(d)) // (2 * abs(d))) AS DECIMAL(38, 0))
                      * 0.0001 AS DECIMAL(20, 4)) END AS price_change_pct,
       created_at
FROM (
  SELECT id AS price_id, symbol, price_date, open_price, high_price, low_price, close_price,
         volume, CAST(close_price - open_price AS DECIMAL(11, 2)) AS price_change,
         CAST(round((close_price - open_price) * 100) AS HUGEINT) * 1000000 AS n,
         CAST(round(open_price * 100) AS HUGEINT) AS d,
         created_at
  FROM daily_prices
)) x WHERE x.symbol IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stocks p WHERE p.symbol = x.symbol)) AS BIGINT) AS failures
UNION ALL
SELECT 55 AS rule_no, 'stg_daily_prices' AS model, 'positive' AS check_name, 'open_price' AS column_name, CAST((SELECT count(*) FILTER (WHERE open_price <= 0) FROM (SELECT price_id, symbol, price_date, open_price, high_price, low_price, close_price, volume,
       price_change,
       CASE WHEN d IS NULL OR d = 0 OR n IS NULL THEN NULL
            ELSE CAST(CAST(sign(n) * sign(d) * ((2 * abs(n) + abs(d)) // (2 * abs(d))) AS DECIMAL(38, 0))
                      * 0.0001 AS DECIMAL(20, 4)) END AS price_change_pct,
       created_at
FROM (
  SELECT id AS price_id, symbol, price_date, open_price, high_price, low_price, close_price,
         volume, CAST(close_price - open_price AS DECIMAL(11, 2)) AS price_change,
         CAST(round((close_price - open_price) * 100) AS HUGEINT) * 1000000 AS n,
         CAST(round(open_price * 100) AS HUGEINT) AS d,
         created_at
  FROM daily_prices
)) x) AS BIGINT) AS failures
UNION ALL
SELECT 56 AS rule_no, 'stg_daily_prices' AS model, 'positive' AS check_name, 'high_price' AS column_name, CAST((SELECT count(*) FILTER (WHERE high_price <= 0) FROM (SELECT price_id, symbol, price_date, open_price, high_price, low_price, close_price, volume,
       price_change,
       CASE WHEN d IS NULL OR d = 0 OR n IS NULL THEN NULL
            ELSE CAST(CAST(sign(n) * sign(d) * ((2 * abs(n) + abs(d)) // (2 * abs(d))) AS DECIMAL(38, 0))
                      * 0.0001 AS DECIMAL(20, 4)) END AS price_change_pct,
       created_at
FROM (
  SELECT id AS price_id, symbol, price_date, open_price, high_price, low_price, close_price,
         volume, CAST(close_price - open_price AS DECIMAL(11, 2)) AS price_change,
         CAST(round((close_price - open_price) * 100) AS HUGEINT) * 1000000 AS n,
         CAST(round(open_price * 100) AS HUGEINT) AS d,
         created_at
  FROM daily_prices
)) x) AS BIGINT) AS failures
UNION ALL
SELECT 57 AS rule_no, 'stg_daily_prices' AS model, 'positive' AS check_name, 'low_price' AS column_name, CAST((SELECT count(*) FILTER (WHERE low_price <= 0) FROM (SELECT price_id, symbol, price_date, open_price, high_price, low_price, close_price, volume,
       price_change,
       CASE WHEN d IS NULL OR d = 0 OR n IS NULL THEN NULL
            ELSE CAST(CAST(sign(n) * sign(d) * ((2 * abs(n) + abs(d)) // (2 * abs(d))) AS DECIMAL(38, 0))
                      * 0.0001 AS DECIMAL(20, 4)) END AS price_change_pct,
       created_at
FROM (
  SELECT id AS price_id, symbol, price_date, open_price, high_price, low_price, close_price,
         volume, CAST(close_price - open_price AS DECIMAL(11, 2)) AS price_change,
         CAST(round((close_price - open_price) * 100) AS HUGEINT) * 1000000 AS n,
         CAST(round(open_price * 100) AS HUGEINT) AS d,
         created_at
  FROM daily_prices
)) x) AS BIGINT) AS failures
UNION ALL
SELECT 58 AS rule_no, 'stg_daily_prices' AS model, 'positive' AS check_name, 'close_price' AS column_name, CAST((SELECT count(*) FILTER (WHERE close_price <= 0) FROM (SELECT price_id, symbol, price_date, open_price, high_price, low_price, close_price, volume,
       price_change,
       CASE WHEN d IS NULL OR d = 0 OR n IS NULL THEN NULL
            ELSE CAST(CAST(sign(n) * sign(d) * ((2 * abs(n) + abs(d)) // (2 * abs(d))) AS DECIMAL(38, 0))
                      * 0.0001 AS DECIMAL(20, 4)) END AS price_change_pct,
       created_at
FROM (
  SELECT id AS price_id, symbol, price_date, open_price, high_price, low_price, close_price,
         volume, CAST(close_price - open_price AS DECIMAL(11, 2)) AS price_change,
         CAST(round((close_price - open_price) * 100) AS HUGEINT) * 1000000 AS n,
         CAST(round(open_price * 100) AS HUGEINT) AS d,
         created_at
  FROM daily_prices
)) x) AS BIGINT) AS failures
UNION ALL
SELECT 59 AS rule_no, 'stg_daily_prices' AS model, 'positive' AS check_name, 'volume' AS column_name, CAST((SELECT count(*) FILTER (WHERE volume <= 0) FROM (SELECT price_id, symbol, price_date, open_price, high_price, low_price, close_price, volume,
       price_change,
       CASE WHEN d IS NULL OR d = 0 OR n IS NULL THEN NULL
            ELSE CAST(CAST(sign(n) * sign(d) * ((2 * abs(n) + abs(d)) // (2 * abs(d))) AS DECIMAL(38, 0))
                      * 0.0001 AS DECIMAL(20, 4)) END AS price_change_pct,
       created_at
FROM (
  SELECT id AS price_id, symbol, price_date, open_price, high_price, low_price, close_price,
         volume, CAST(close_price - open_price AS DECIMAL(11, 2)) AS price_change,
         CAST(round((close_price - open_price) * 100) AS HUGEINT) * 1000000 AS n,
         CAST(round(open_price * 100) AS HUGEINT) AS d,
         created_at
  FROM daily_prices
)) x) AS BIGINT) AS failures
)),
mart AS (SELECT model, check_name, column_name, failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM (
SELECT 0 AS rule_no, 'mart_account_summary' AS model, 'unique' AS check_name, 'account_id' AS column_name, CAST((SELECT count(*) FROM (SELECT account_id FROM (SELECT a.account_id, a.user_name, a.account_type, a.balance,
       CAST(coalesce(t.total_trades, 0) AS BIGINT) AS total_trades,
       CAST(coalesce(t.total_traded_amount, 0) AS DECIMAL(25, 2)) AS total_traded_amount,
       t.first_trade_at, t.last_trade_at
FROM accounts a
LEFT JOIN (
  SELECT account_id, count(trade_id) AS total_trades, sum(total_amount) AS total_traded_amount,
         min(traded_at) AS first_trade_at, max(traded_at) AS last_trade_at
  FROM trades GROUP BY account_id
) t ON a.account_id = t.account_id) x WHERE account_id IS NOT NULL GROUP BY account_id HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 1 AS rule_no, 'mart_account_summary' AS model, 'not_null' AS check_name, 'account_id' AS column_name, CAST((SELECT count(*) FILTER (WHERE account_id IS NULL) FROM (SELECT a.account_id, a.user_name, a.account_type, a.balance,
       CAST(coalesce(t.total_trades, 0) AS BIGINT) AS total_trades,
       CAST(coalesce(t.total_traded_amount, 0) AS DECIMAL(25, 2)) AS total_traded_amount,
       t.first_trade_at, t.last_trade_at
FROM accounts a
LEFT JOIN (
  SELECT account_id, count(trade_id) AS total_trades, sum(total_amount) AS total_traded_amount,
         min(traded_at) AS first_trade_at, max(traded_at) AS last_trade_at
  FROM trades GROUP BY account_id
) t ON a.account_id = t.account_id) x) AS BIGINT) AS failures
UNION ALL
SELECT 2 AS rule_no, 'mart_account_summary' AS model, 'not_null' AS check_name, 'account_type' AS column_name, CAST((SELECT count(*) FILTER (WHERE account_type IS NULL) FROM (SELECT a.account_id, a.user_name, a.account_type, a.balance,
       CAST(coalesce(t.total_trades, 0) AS BIGINT) AS total_trades,
       CAST(coalesce(t.total_traded_amount, 0) AS DECIMAL(25, 2)) AS total_traded_amount,
       t.first_trade_at, t.last_trade_at
FROM accounts a
LEFT JOIN (
  SELECT account_id, count(trade_id) AS total_trades, sum(total_amount) AS total_traded_amount,
         min(traded_at) AS first_trade_at, max(traded_at) AS last_trade_at
  FROM trades GROUP BY account_id
) t ON a.account_id = t.account_id) x) AS BIGINT) AS failures
UNION ALL
SELECT 3 AS rule_no, 'mart_account_summary' AS model, 'not_null' AS check_name, 'balance' AS column_name, CAST((SELECT count(*) FILTER (WHERE balance IS NULL) FROM (SELECT a.account_id, a.user_name, a.account_type, a.balance,
       CAST(coalesce(t.total_trades, 0) AS BIGINT) AS total_trades,
       CAST(coalesce(t.total_traded_amount, 0) AS DECIMAL(25, 2)) AS total_traded_amount,
       t.first_trade_at, t.last_trade_at
FROM accounts a
LEFT JOIN (
  SELECT account_id, count(trade_id) AS total_trades, sum(total_amount) AS total_traded_amount,
         min(traded_at) AS first_trade_at, max(traded_at) AS last_trade_at
  FROM trades GROUP BY account_id
) t ON a.account_id = t.account_id) x) AS BIGINT) AS failures
UNION ALL
SELECT 4 AS rule_no, 'mart_account_summary' AS model, 'not_null' AS check_name, 'total_trades' AS column_name, CAST((SELECT count(*) FILTER (WHERE total_trades IS NULL) FROM (SELECT a.account_id, a.user_name, a.account_type, a.balance,
       CAST(coalesce(t.total_trades, 0) AS BIGINT) AS total_trades,
       CAST(coalesce(t.total_traded_amount, 0) AS DECIMAL(25, 2)) AS total_traded_amount,
       t.first_trade_at, t.last_trade_at
FROM accounts a
LEFT JOIN (
  SELECT account_id, count(trade_id) AS total_trades, sum(total_amount) AS total_traded_amount,
         min(traded_at) AS first_trade_at, max(traded_at) AS last_trade_at
  FROM trades GROUP BY account_id
) t ON a.account_id = t.account_id) x) AS BIGINT) AS failures
UNION ALL
SELECT 5 AS rule_no, 'mart_account_summary' AS model, 'accepted_values' AS check_name, 'account_type' AS column_name, CAST((SELECT count(DISTINCT account_type) FROM (SELECT a.account_id, a.user_name, a.account_type, a.balance,
       CAST(coalesce(t.total_trades, 0) AS BIGINT) AS total_trades,
       CAST(coalesce(t.total_traded_amount, 0) AS DECIMAL(25, 2)) AS total_traded_amount,
       t.first_trade_at, t.last_trade_at
FROM accounts a
LEFT JOIN (
  SELECT account_id, count(trade_id) AS total_trades, sum(total_amount) AS total_traded_amount,
         min(traded_at) AS first_trade_at, max(traded_at) AS last_trade_at
  FROM trades GROUP BY account_id
) t ON a.account_id = t.account_id) x WHERE account_type IS NOT NULL AND account_type NOT IN ('individual', 'institutional')) AS BIGINT) AS failures
UNION ALL
SELECT 6 AS rule_no, 'mart_account_summary' AS model, 'positive' AS check_name, 'balance' AS column_name, CAST((SELECT count(*) FILTER (WHERE balance <= 0) FROM (SELECT a.account_id, a.user_name, a.account_type, a.balance,
       CAST(coalesce(t.total_trades, 0) AS BIGINT) AS total_trades,
       CAST(coalesce(t.total_traded_amount, 0) AS DECIMAL(25, 2)) AS total_traded_amount,
       t.first_trade_at, t.last_trade_at
FROM accounts a
LEFT JOIN (
  SELECT account_id, count(trade_id) AS total_trades, sum(total_amount) AS total_traded_amount,
         min(traded_at) AS first_trade_at, max(traded_at) AS last_trade_at
  FROM trades GROUP BY account_id
) t ON a.account_id = t.account_id) x) AS BIGINT) AS failures
UNION ALL
SELECT 7 AS rule_no, 'mart_daily_trading' AS model, 'not_null' AS check_name, 'trade_date' AS column_name, CAST((SELECT count(*) FILTER (WHERE trade_date IS NULL) FROM (SELECT d.trade_date, d.symbol, s.company_name, s.sector, s.exchange,
       CAST(d.total_trades AS BIGINT) AS total_trades,
       CAST(d.total_quantity AS BIGINT) AS total_quantity,
       CAST(d.total_amount AS DECIMAL(25, 2)) AS total_amount,
       CASE WHEN d.pn = 0 THEN NULL
            ELSE CAST(CAST(sign(d.ps) * ((2 * abs(d.ps) + d.pn) // (2 * d.pn)) AS DECIMAL(38, 0))
                      * 0.01 AS DECIMAL(10, 2)) END AS avg_price
FROM (
  SELECT CAST(traded_at AS DATE) AS trade_date, symbol, count(trade_id) AS total_trades,
         sum(quantity) AS total_quantity, sum(total_amount) AS total_amount,
         sum(CAST(round(price * 100) AS HUGEINT)) AS ps, count(price) AS pn
  FROM trades GROUP BY 1, 2
) d
LEFT JOIN stocks s ON d.symbol = s.symbol) x) AS BIGINT) AS failures
UNION ALL
SELECT 8 AS rule_no, 'mart_daily_trading' AS model, 'not_null' AS check_name, 'symbol' AS column_name, CAST((SELECT count(*) FILTER (WHERE symbol IS NULL) FROM (SELECT d.trade_date, d.symbol, s.company_name, s.sector, s.exchange,
       CAST(d.total_trades AS BIGINT) AS total_trades,
       CAST(d.total_quantity AS BIGINT) AS total_quantity,
       CAST(d.total_amount AS DECIMAL(25, 2)) AS total_amount,
       CASE WHEN d.pn = 0 THEN NULL
            ELSE CAST(CAST(sign(d.ps) * ((2 * abs(d.ps) + d.pn) // (2 * d.pn)) AS DECIMAL(38, 0))
                      * 0.01 AS DECIMAL(10, 2)) END AS avg_price
FROM (
  SELECT CAST(traded_at AS DATE) AS trade_date, symbol, count(trade_id) AS total_trades,
         sum(quantity) AS total_quantity, sum(total_amount) AS total_amount,
         sum(CAST(round(price * 100) AS HUGEINT)) AS ps, count(price) AS pn
  FROM trades GROUP BY 1, 2
) d
LEFT JOIN stocks s ON d.symbol = s.symbol) x) AS BIGINT) AS failures
UNION ALL
SELECT 9 AS rule_no, 'mart_daily_trading' AS model, 'not_null' AS check_name, 'total_trades' AS column_name, CAST((SELECT count(*) FILTER (WHERE total_trades IS NULL) FROM (SELECT d.trade_date, d.symbol, s.company_name, s.sector, s.exchange,
       CAST(d.total_trades AS BIGINT) AS total_trades,
       CAST(d.total_quantity AS BIGINT) AS total_quantity,
       CAST(d.total_amount AS DECIMAL(25, 2)) AS total_amount,
       CASE WHEN d.pn = 0 THEN NULL
            ELSE CAST(CAST(sign(d.ps) * ((2 * abs(d.ps) + d.pn) // (2 * d.pn)) AS DECIMAL(38, 0))
                      * 0.01 AS DECIMAL(10, 2)) END AS avg_price
FROM (
  SELECT CAST(traded_at AS DATE) AS trade_date, symbol, count(trade_id) AS total_trades,
         sum(quantity) AS total_quantity, sum(total_amount) AS total_amount,
         sum(CAST(round(price * 100) AS HUGEINT)) AS ps, count(price) AS pn
  FROM trades GROUP BY 1, 2
) d
LEFT JOIN stocks s ON d.symbol = s.symbol) x) AS BIGINT) AS failures
UNION ALL
SELECT 10 AS rule_no, 'mart_daily_trading' AS model, 'not_null' AS check_name, 'total_amount' AS column_name, CAST((SELECT count(*) FILTER (WHERE total_amount IS NULL) FROM (SELECT d.trade_date, d.symbol, s.company_name, s.sector, s.exchange,
       CAST(d.total_trades AS BIGINT) AS total_trades,
       CAST(d.total_quantity AS BIGINT) AS total_quantity,
       CAST(d.total_amount AS DECIMAL(25, 2)) AS total_amount,
       CASE WHEN d.pn = 0 THEN NULL
            ELSE CAST(CAST(sign(d.ps) * ((2 * abs(d.ps) + d.pn) // (2 * d.pn)) AS DECIMAL(38, 0))
                      * 0.01 AS DECIMAL(10, 2)) END AS avg_price
FROM (
  SELECT CAST(traded_at AS DATE) AS trade_date, symbol, count(trade_id) AS total_trades,
         sum(quantity) AS total_quantity, sum(total_amount) AS total_amount,
         sum(CAST(round(price * 100) AS HUGEINT)) AS ps, count(price) AS pn
  FROM trades GROUP BY 1, 2
) d
LEFT JOIN stocks s ON d.symbol = s.symbol) x) AS BIGINT) AS failures
UNION ALL
SELECT 11 AS rule_no, 'mart_stock_performance' AS model, 'unique' AS check_name, 'symbol' AS column_name, CAST((SELECT count(*) FROM (SELECT symbol FROM (WITH bars AS (
  SELECT symbol, price_date, open_price, close_price, high_price, low_price, volume,
         CAST(round(close_price * 100) AS HUGEINT) AS close_c
  FROM daily_prices
), stats AS (
  SELECT symbol, max(price_date) AS latest_price_date,
         arg_max_null(open_price, price_date) AS lo_open, arg_max_null(close_price, price_date) AS lo_close,
         sum(close_c) AS cs, count(close_c) AS cn,
         max(high_price) AS all_time_high, min(low_price) AS all_time_low,
         sum(volume) AS total_volume
  FROM bars GROUP BY symbol
), latest AS (
  SELECT *, CAST(round((lo_close - lo_open) * 100) AS HUGEINT) * 1000000 AS n,
         CAST(round(lo_open * 100) AS HUGEINT) AS d
  FROM stats
)
SELECT s.symbol, s.company_name, s.sector, s.exchange, l.latest_price_date,
       l.lo_close AS latest_close_price,
       CAST(l.lo_close - l.lo_open AS DECIMAL(11, 2)) AS latest_price_change,
       CASE WHEN l.d IS NULL OR l.d = 0 OR l.n IS NULL THEN NULL
            ELSE CAST(CAST(sign(l.n) * sign(l.d) * ((2 * abs(l.n) + abs(l.d)) // (2 * abs(l.d)))
                           AS DECIMAL(38, 0)) * 0.0001 AS DECIMAL(20, 4)) END
         AS latest_price_change_pct,
       CASE WHEN l.cn > 0 THEN CAST(CAST(sign(l.cs) * ((2 * abs(l.cs) * 10000 + l.cn) // (2 * l.cn))
                                         AS DECIMAL(38, 0)) * 0.000001 AS DECIMAL(38, 6)) END
         AS avg_close_price,
       l.all_time_high, l.all_time_low, CAST(l.total_volume AS BIGINT) AS total_volume
FROM stocks s LEFT JOIN latest l ON s.symbol = l.symbol) x WHERE symbol IS NOT NULL GROUP BY symbol HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 12 AS rule_no, 'mart_stock_performance' AS model, 'not_null' AS check_name, 'symbol' AS column_name, CAST((SELECT count(*) FILTER (WHERE symbol IS NULL) FROM (WITH bars AS (
  SELECT symbol, price_date, open_price, close_price, high_price, low_price, volume,
         CAST(round(close_price * 100) AS HUGEINT) AS close_c
  FROM daily_prices
), stats AS (
  SELECT symbol, max(price_date) AS latest_price_date,
         arg_max_null(open_price, price_date) AS lo_open, arg_max_null(close_price, price_date) AS lo_close,
         sum(close_c) AS cs, count(close_c) AS cn,
         max(high_price) AS all_time_high, min(low_price) AS all_time_low,
         sum(volume) AS total_volume
  FROM bars GROUP BY symbol
), latest AS (
  SELECT *, CAST(round((lo_close - lo_open) * 100) AS HUGEINT) * 1000000 AS n,
         CAST(round(lo_open * 100) AS HUGEINT) AS d
  FROM stats
)
SELECT s.symbol, s.company_name, s.sector, s.exchange, l.latest_price_date,
       l.lo_close AS latest_close_price,
       CAST(l.lo_close - l.lo_open AS DECIMAL(11, 2)) AS latest_price_change,
       CASE WHEN l.d IS NULL OR l.d = 0 OR l.n IS NULL THEN NULL
            ELSE CAST(CAST(sign(l.n) * sign(l.d) * ((2 * abs(l.n) + abs(l.d)) // (2 * abs(l.d)))
                           AS DECIMAL(38, 0)) * 0.0001 AS DECIMAL(20, 4)) END
         AS latest_price_change_pct,
       CASE WHEN l.cn > 0 THEN CAST(CAST(sign(l.cs) * ((2 * abs(l.cs) * 10000 + l.cn) // (2 * l.cn))
                                         AS DECIMAL(38, 0)) * 0.000001 AS DECIMAL(38, 6)) END
         AS avg_close_price,
       l.all_time_high, l.all_time_low, CAST(l.total_volume AS BIGINT) AS total_volume
FROM stocks s LEFT JOIN latest l ON s.symbol = l.symbol) x) AS BIGINT) AS failures
UNION ALL
SELECT 13 AS rule_no, 'mart_stock_performance' AS model, 'not_null' AS check_name, 'company_name' AS column_name, CAST((SELECT count(*) FILTER (WHERE company_name IS NULL) FROM (WITH bars AS (
  SELECT symbol, price_date, open_price, close_price, high_price, low_price, volume,
         CAST(round(close_price * 100) AS HUGEINT) AS close_c
  FROM daily_prices
), stats AS (
  SELECT symbol, max(price_date) AS latest_price_date,
         arg_max_null(open_price, price_date) AS lo_open, arg_max_null(close_price, price_date) AS lo_close,
         sum(close_c) AS cs, count(close_c) AS cn,
         max(high_price) AS all_time_high, min(low_price) AS all_time_low,
         sum(volume) AS total_volume
  FROM bars GROUP BY symbol
), latest AS (
  SELECT *, CAST(round((lo_close - lo_open) * 100) AS HUGEINT) * 1000000 AS n,
         CAST(round(lo_open * 100) AS HUGEINT) AS d
  FROM stats
)
SELECT s.symbol, s.company_name, s.sector, s.exchange, l.latest_price_date,
       l.lo_close AS latest_close_price,
       CAST(l.lo_close - l.lo_open AS DECIMAL(11, 2)) AS latest_price_change,
       CASE WHEN l.d IS NULL OR l.d = 0 OR l.n IS NULL THEN NULL
            ELSE CAST(CAST(sign(l.n) * sign(l.d) * ((2 * abs(l.n) + abs(l.d)) // (2 * abs(l.d)))
                           AS DECIMAL(38, 0)) * 0.0001 AS DECIMAL(20, 4)) END
         AS latest_price_change_pct,
       CASE WHEN l.cn > 0 THEN CAST(CAST(sign(l.cs) * ((2 * abs(l.cs) * 10000 + l.cn) // (2 * l.cn))
                                         AS DECIMAL(38, 0)) * 0.000001 AS DECIMAL(38, 6)) END
         AS avg_close_price,
       l.all_time_high, l.all_time_low, CAST(l.total_volume AS BIGINT) AS total_volume
FROM stocks s LEFT JOIN latest l ON s.symbol = l.symbol) x) AS BIGINT) AS failures
UNION ALL
SELECT 14 AS rule_no, 'mart_stock_performance' AS model, 'not_null' AS check_name, 'sector' AS column_name, CAST((SELECT count(*) FILTER (WHERE sector IS NULL) FROM (WITH bars AS (
  SELECT symbol, price_date, open_price, close_price, high_price, low_price, volume,
         CAST(round(close_price * 100) AS HUGEINT) AS close_c
  FROM daily_prices
), stats AS (
  SELECT symbol, max(price_date) AS latest_price_date,
         arg_max_null(open_price, price_date) AS lo_open, arg_max_null(close_price, price_date) AS lo_close,
         sum(close_c) AS cs, count(close_c) AS cn,
         max(high_price) AS all_time_high, min(low_price) AS all_time_low,
         sum(volume) AS total_volume
  FROM bars GROUP BY symbol
), latest AS (
  SELECT *, CAST(round((lo_close - lo_open) * 100) AS HUGEINT) * 1000000 AS n,
         CAST(round(lo_open * 100) AS HUGEINT) AS d
  FROM stats
)
SELECT s.symbol, s.company_name, s.sector, s.exchange, l.latest_price_date,
       l.lo_close AS latest_close_price,
       CAST(l.lo_close - l.lo_open AS DECIMAL(11, 2)) AS latest_price_change,
       CASE WHEN l.d IS NULL OR l.d = 0 OR l.n IS NULL THEN NULL
            ELSE CAST(CAST(sign(l.n) * sign(l.d) * ((2 * abs(l.n) + abs(l.d)) // (2 * abs(l.d)))
                           AS DECIMAL(38, 0)) * 0.0001 AS DECIMAL(20, 4)) END
         AS latest_price_change_pct,
       CASE WHEN l.cn > 0 THEN CAST(CAST(sign(l.cs) * ((2 * abs(l.cs) * 10000 + l.cn) // (2 * l.cn))
                                         AS DECIMAL(38, 0)) * 0.000001 AS DECIMAL(38, 6)) END
         AS avg_close_price,
       l.all_time_high, l.all_time_low, CAST(l.total_volume AS BIGINT) AS total_volume
FROM stocks s LEFT JOIN latest l ON s.symbol = l.symbol) x) AS BIGINT) AS failures
UNION ALL
SELECT 15 AS rule_no, 'mart_sector_performance' AS model, 'unique' AS check_name, 'sector' AS column_name, CAST((SELECT count(*) FROM (SELECT sector FROM (WITH bars AS (
  SELECT symbol, price_date, high_price, low_price, volume,
         CAST(round(close_price * 100) AS HUGEINT) AS close_c,
         CAST(round((close_price - open_price) * 100) AS HUGEINT) * 1000000 AS n,
         CAST(round(open_price * 100) AS HUGEINT) AS d
  FROM daily_prices
), pct AS (
  SELECT *, CASE WHEN d IS NULL OR d = 0 OR n IS NULL THEN NULL
                 ELSE sign(n) * sign(d) * ((2 * abs(n) + abs(d)) // (2 * abs(d))) END AS p4
  FROM bars
), stats AS (
  SELECT symbol, sum(close_c) AS cs, count(close_c) AS cn, max(high_price) AS hi,
         min(low_price) AS lo, sum(volume) AS vol,
         sum(CASE WHEN price_date >= DATE '2024-10-30' THEN volume END) AS rvol,
         sum(CASE WHEN price_date >= DATE '2024-10-30' THEN p4 END) AS ps,
         count(CASE WHEN price_date >= DATE '2024-10-30' THEN p4 END) AS pn,
         stddev_samp(CASE WHEN price_date >= DATE '2024-10-30' THEN CAST(p4 AS DOUBLE) / 10000 END) AS vola
  FROM pct GROUP BY symbol
), per AS (
  SELECT s.sector, s.exchange, s.symbol,
         CASE WHEN t.cn > 0 THEN sign(t.cs) * ((2 * abs(t.cs) * CAST(10000000000000000 AS HUGEINT) + t.cn) // (2 * t.cn)) END AS mc,
         t.hi, t.lo, t.vol, t.rvol,
         CASE WHEN t.pn > 0 THEN sign(t.ps) * ((2 * abs(t.ps) * CAST(100000000000000 AS HUGEINT) + t.pn) // (2 * t.pn)) END AS mr,
         t.vola
  FROM stocks s LEFT JOIN stats t ON s.symbol = t.symbol
), agg AS (
  SELECT sector, exchange, count(*) AS stock_count,
         sum(mc) AS smc, count(mc) AS nmc, max(hi) AS hi, min(lo) AS lo,
         sum(vol) AS vol, sum(rvol) AS rvol, sum(mr) AS smr, count(mr) AS nmr,
         avg(vola) AS vola
  FROM per GROUP BY sector, exchange
)
SELECT sector, exchange, CAST(stock_count AS BIGINT) AS stock_count,
       CASE WHEN nmc > 0 THEN CAST(CAST(sign(smc) * ((2 * abs(smc) + nmc * CAST(10000000000000000 AS HUGEINT))
                                   // (2 * nmc * CAST(10000000000000000 AS HUGEINT))) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(38, 2)) END
         AS sector_avg_price,
       CAST(hi AS DECIMAL(10, 2)) AS sector_all_time_high,
       CAST(lo AS DECIMAL(10, 2)) AS sector_all_time_low,
       CAST(vol AS BIGINT) AS total_volume, CAST(rvol AS BIGINT) AS recent_30d_volume,
       CASE WHEN nmr > 0 THEN CAST(CAST(sign(smr) * ((2 * abs(smr) + nmr * CAST(100000000000000 AS HUGEINT))
                                   // (2 * nmr * CAST(100000000000000 AS HUGEINT))) AS DECIMAL(38, 0)) * 0.0001 AS DECIMAL(38, 4)) END
         AS avg_daily_return_pct,
       round(vola, 4) AS avg_volatility_pct
FROM agg) x WHERE sector IS NOT NULL GROUP BY sector HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 16 AS rule_no, 'mart_sector_performance' AS model, 'not_null' AS check_name, 'sector' AS column_name, CAST((SELECT count(*) FILTER (WHERE sector IS NULL) FROM (WITH bars AS (
  SELECT symbol, price_date, high_price, low_price, volume,
         CAST(round(close_price * 100) AS HUGEINT) AS close_c,
         CAST(round((close_price - open_price) * 100) AS HUGEINT) * 1000000 AS n,
         CAST(round(open_price * 100) AS HUGEINT) AS d
  FROM daily_prices
), pct AS (
  SELECT *, CASE WHEN d IS NULL OR d = 0 OR n IS NULL THEN NULL
                 ELSE sign(n) * sign(d) * ((2 * abs(n) + abs(d)) // (2 * abs(d))) END AS p4
  FROM bars
), stats AS (
  SELECT symbol, sum(close_c) AS cs, count(close_c) AS cn, max(high_price) AS hi,
         min(low_price) AS lo, sum(volume) AS vol,
         sum(CASE WHEN price_date >= DATE '2024-10-30' THEN volume END) AS rvol,
         sum(CASE WHEN price_date >= DATE '2024-10-30' THEN p4 END) AS ps,
         count(CASE WHEN price_date >= DATE '2024-10-30' THEN p4 END) AS pn,
         stddev_samp(CASE WHEN price_date >= DATE '2024-10-30' THEN CAST(p4 AS DOUBLE) / 10000 END) AS vola
  FROM pct GROUP BY symbol
), per AS (
  SELECT s.sector, s.exchange, s.symbol,
         CASE WHEN t.cn > 0 THEN sign(t.cs) * ((2 * abs(t.cs) * CAST(10000000000000000 AS HUGEINT) + t.cn) // (2 * t.cn)) END AS mc,
         t.hi, t.lo, t.vol, t.rvol,
         CASE WHEN t.pn > 0 THEN sign(t.ps) * ((2 * abs(t.ps) * CAST(100000000000000 AS HUGEINT) + t.pn) // (2 * t.pn)) END AS mr,
         t.vola
  FROM stocks s LEFT JOIN stats t ON s.symbol = t.symbol
), agg AS (
  SELECT sector, exchange, count(*) AS stock_count,
         sum(mc) AS smc, count(mc) AS nmc, max(hi) AS hi, min(lo) AS lo,
         sum(vol) AS vol, sum(rvol) AS rvol, sum(mr) AS smr, count(mr) AS nmr,
         avg(vola) AS vola
  FROM per GROUP BY sector, exchange
)
SELECT sector, exchange, CAST(stock_count AS BIGINT) AS stock_count,
       CASE WHEN nmc > 0 THEN CAST(CAST(sign(smc) * ((2 * abs(smc) + nmc * CAST(10000000000000000 AS HUGEINT))
                                   // (2 * nmc * CAST(10000000000000000 AS HUGEINT))) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(38, 2)) END
         AS sector_avg_price,
       CAST(hi AS DECIMAL(10, 2)) AS sector_all_time_high,
       CAST(lo AS DECIMAL(10, 2)) AS sector_all_time_low,
       CAST(vol AS BIGINT) AS total_volume, CAST(rvol AS BIGINT) AS recent_30d_volume,
       CASE WHEN nmr > 0 THEN CAST(CAST(sign(smr) * ((2 * abs(smr) + nmr * CAST(100000000000000 AS HUGEINT))
                                   // (2 * nmr * CAST(100000000000000 AS HUGEINT))) AS DECIMAL(38, 0)) * 0.0001 AS DECIMAL(38, 4)) END
         AS avg_daily_return_pct,
       round(vola, 4) AS avg_volatility_pct
FROM agg) x) AS BIGINT) AS failures
UNION ALL
SELECT 17 AS rule_no, 'mart_sector_performance' AS model, 'not_null' AS check_name, 'stock_count' AS column_name, CAST((SELECT count(*) FILTER (WHERE stock_count IS NULL) FROM (WITH bars AS (
  SELECT symbol, price_date, high_price, low_price, volume,
         CAST(round(close_price * 100) AS HUGEINT) AS close_c,
         CAST(round((close_price - open_price) * 100) AS HUGEINT) * 1000000 AS n,
         CAST(round(open_price * 100) AS HUGEINT) AS d
  FROM daily_prices
), pct AS (
  SELECT *, CASE WHEN d IS NULL OR d = 0 OR n IS NULL THEN NULL
                 ELSE sign(n) * sign(d) * ((2 * abs(n) + abs(d)) // (2 * abs(d))) END AS p4
  FROM bars
), stats AS (
  SELECT symbol, sum(close_c) AS cs, count(close_c) AS cn, max(high_price) AS hi,
         min(low_price) AS lo, sum(volume) AS vol,
         sum(CASE WHEN price_date >= DATE '2024-10-30' THEN volume END) AS rvol,
         sum(CASE WHEN price_date >= DATE '2024-10-30' THEN p4 END) AS ps,
         count(CASE WHEN price_date >= DATE '2024-10-30' THEN p4 END) AS pn,
         stddev_samp(CASE WHEN price_date >= DATE '2024-10-30' THEN CAST(p4 AS DOUBLE) / 10000 END) AS vola
  FROM pct GROUP BY symbol
), per AS (
  SELECT s.sector, s.exchange, s.symbol,
         CASE WHEN t.cn > 0 THEN sign(t.cs) * ((2 * abs(t.cs) * CAST(10000000000000000 AS HUGEINT) + t.cn) // (2 * t.cn)) END AS mc,
         t.hi, t.lo, t.vol, t.rvol,
         CASE WHEN t.pn > 0 THEN sign(t.ps) * ((2 * abs(t.ps) * CAST(100000000000000 AS HUGEINT) + t.pn) // (2 * t.pn)) END AS mr,
         t.vola
  FROM stocks s LEFT JOIN stats t ON s.symbol = t.symbol
), agg AS (
  SELECT sector, exchange, count(*) AS stock_count,
         sum(mc) AS smc, count(mc) AS nmc, max(hi) AS hi, min(lo) AS lo,
         sum(vol) AS vol, sum(rvol) AS rvol, sum(mr) AS smr, count(mr) AS nmr,
         avg(vola) AS vola
  FROM per GROUP BY sector, exchange
)
SELECT sector, exchange, CAST(stock_count AS BIGINT) AS stock_count,
       CASE WHEN nmc > 0 THEN CAST(CAST(sign(smc) * ((2 * abs(smc) + nmc * CAST(10000000000000000 AS HUGEINT))
                                   // (2 * nmc * CAST(10000000000000000 AS HUGEINT))) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(38, 2)) END
         AS sector_avg_price,
       CAST(hi AS DECIMAL(10, 2)) AS sector_all_time_high,
       CAST(lo AS DECIMAL(10, 2)) AS sector_all_time_low,
       CAST(vol AS BIGINT) AS total_volume, CAST(rvol AS BIGINT) AS recent_30d_volume,
       CASE WHEN nmr > 0 THEN CAST(CAST(sign(smr) * ((2 * abs(smr) + nmr * CAST(100000000000000 AS HUGEINT))
                                   // (2 * nmr * CAST(100000000000000 AS HUGEINT))) AS DECIMAL(38, 0)) * 0.0001 AS DECIMAL(38, 4)) END
         AS avg_daily_return_pct,
       round(vola, 4) AS avg_volatility_pct
FROM agg) x) AS BIGINT) AS failures
UNION ALL
SELECT 18 AS rule_no, 'mart_sector_performance' AS model, 'not_null' AS check_name, 'total_volume' AS column_name, CAST((SELECT count(*) FILTER (WHERE total_volume IS NULL) FROM (WITH bars AS (
  SELECT symbol, price_date, high_price, low_price, volume,
         CAST(round(close_price * 100) AS HUGEINT) AS close_c,
         CAST(round((close_price - open_price) * 100) AS HUGEINT) * 1000000 AS n,
         CAST(round(open_price * 100) AS HUGEINT) AS d
  FROM daily_prices
), pct AS (
  SELECT *, CASE WHEN d IS NULL OR d = 0 OR n IS NULL THEN NULL
                 ELSE sign(n) * sign(d) * ((2 * abs(n) + abs(d)) // (2 * abs(d))) END AS p4
  FROM bars
), stats AS (
  SELECT symbol, sum(close_c) AS cs, count(close_c) AS cn, max(high_price) AS hi,
         min(low_price) AS lo, sum(volume) AS vol,
         sum(CASE WHEN price_date >= DATE '2024-10-30' THEN volume END) AS rvol,
         sum(CASE WHEN price_date >= DATE '2024-10-30' THEN p4 END) AS ps,
         count(CASE WHEN price_date >= DATE '2024-10-30' THEN p4 END) AS pn,
         stddev_samp(CASE WHEN price_date >= DATE '2024-10-30' THEN CAST(p4 AS DOUBLE) / 10000 END) AS vola
  FROM pct GROUP BY symbol
), per AS (
  SELECT s.sector, s.exchange, s.symbol,
         CASE WHEN t.cn > 0 THEN sign(t.cs) * ((2 * abs(t.cs) * CAST(10000000000000000 AS HUGEINT) + t.cn) // (2 * t.cn)) END AS mc,
         t.hi, t.lo, t.vol, t.rvol,
         CASE WHEN t.pn > 0 THEN sign(t.ps) * ((2 * abs(t.ps) * CAST(100000000000000 AS HUGEINT) + t.pn) // (2 * t.pn)) END AS mr,
         t.vola
  FROM stocks s LEFT JOIN stats t ON s.symbol = t.symbol
), agg AS (
  SELECT sector, exchange, count(*) AS stock_count,
         sum(mc) AS smc, count(mc) AS nmc, max(hi) AS hi, min(lo) AS lo,
         sum(vol) AS vol, sum(rvol) AS rvol, sum(mr) AS smr, count(mr) AS nmr,
         avg(vola) AS vola
  FROM per GROUP BY sector, exchange
)
SELECT sector, exchange, CAST(stock_count AS BIGINT) AS stock_count,
       CASE WHEN nmc > 0 THEN CAST(CAST(sign(smc) * ((2 * abs(smc) + nmc * CAST(10000000000000000 AS HUGEINT))
                                   // (2 * nmc * CAST(10000000000000000 AS HUGEINT))) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(38, 2)) END
         AS sector_avg_price,
       CAST(hi AS DECIMAL(10, 2)) AS sector_all_time_high,
       CAST(lo AS DECIMAL(10, 2)) AS sector_all_time_low,
       CAST(vol AS BIGINT) AS total_volume, CAST(rvol AS BIGINT) AS recent_30d_volume,
       CASE WHEN nmr > 0 THEN CAST(CAST(sign(smr) * ((2 * abs(smr) + nmr * CAST(100000000000000 AS HUGEINT))
                                   // (2 * nmr * CAST(100000000000000 AS HUGEINT))) AS DECIMAL(38, 0)) * 0.0001 AS DECIMAL(38, 4)) END
         AS avg_daily_return_pct,
       round(vola, 4) AS avg_volatility_pct
FROM agg) x) AS BIGINT) AS failures
UNION ALL
SELECT 19 AS rule_no, 'mart_sector_performance' AS model, 'positive' AS check_name, 'stock_count' AS column_name, CAST((SELECT count(*) FILTER (WHERE stock_count <= 0) FROM (WITH bars AS (
  SELECT symbol, price_date, high_price, low_price, volume,
         CAST(round(close_price * 100) AS HUGEINT) AS close_c,
         CAST(round((close_price - open_price) * 100) AS HUGEINT) * 1000000 AS n,
         CAST(round(open_price * 100) AS HUGEINT) AS d
  FROM daily_prices
), pct AS (
  SELECT *, CASE WHEN d IS NULL OR d = 0 OR n IS NULL THEN NULL
                 ELSE sign(n) * sign(d) * ((2 * abs(n) + abs(d)) // (2 * abs(d))) END AS p4
  FROM bars
), stats AS (
  SELECT symbol, sum(close_c) AS cs, count(close_c) AS cn, max(high_price) AS hi,
         min(low_price) AS lo, sum(volume) AS vol,
         sum(CASE WHEN price_date >= DATE '2024-10-30' THEN volume END) AS rvol,
         sum(CASE WHEN price_date >= DATE '2024-10-30' THEN p4 END) AS ps,
         count(CASE WHEN price_date >= DATE '2024-10-30' THEN p4 END) AS pn,
         stddev_samp(CASE WHEN price_date >= DATE '2024-10-30' THEN CAST(p4 AS DOUBLE) / 10000 END) AS vola
  FROM pct GROUP BY symbol
), per AS (
  SELECT s.sector, s.exchange, s.symbol,
         CASE WHEN t.cn > 0 THEN sign(t.cs) * ((2 * abs(t.cs) * CAST(10000000000000000 AS HUGEINT) + t.cn) // (2 * t.cn)) END AS mc,
         t.hi, t.lo, t.vol, t.rvol,
         CASE WHEN t.pn > 0 THEN sign(t.ps) * ((2 * abs(t.ps) * CAST(100000000000000 AS HUGEINT) + t.pn) // (2 * t.pn)) END AS mr,
         t.vola
  FROM stocks s LEFT JOIN stats t ON s.symbol = t.symbol
), agg AS (
  SELECT sector, exchange, count(*) AS stock_count,
         sum(mc) AS smc, count(mc) AS nmc, max(hi) AS hi, min(lo) AS lo,
         sum(vol) AS vol, sum(rvol) AS rvol, sum(mr) AS smr, count(mr) AS nmr,
         avg(vola) AS vola
  FROM per GROUP BY sector, exchange
)
SELECT sector, exchange, CAST(stock_count AS BIGINT) AS stock_count,
       CASE WHEN nmc > 0 THEN CAST(CAST(sign(smc) * ((2 * abs(smc) + nmc * CAST(10000000000000000 AS HUGEINT))
                                   // (2 * nmc * CAST(10000000000000000 AS HUGEINT))) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(38, 2)) END
         AS sector_avg_price,
       CAST(hi AS DECIMAL(10, 2)) AS sector_all_time_high,
       CAST(lo AS DECIMAL(10, 2)) AS sector_all_time_low,
       CAST(vol AS BIGINT) AS total_volume, CAST(rvol AS BIGINT) AS recent_30d_volume,
       CASE WHEN nmr > 0 THEN CAST(CAST(sign(smr) * ((2 * abs(smr) + nmr * CAST(100000000000000 AS HUGEINT))
                                   // (2 * nmr * CAST(100000000000000 AS HUGEINT))) AS DECIMAL(38, 0)) * 0.0001 AS DECIMAL(38, 4)) END
         AS avg_daily_return_pct,
       round(vola, 4) AS avg_volatility_pct
FROM agg) x) AS BIGINT) AS failures
))
SELECT * FROM staged
UNION ALL
SELECT * FROM mart WHERE (SELECT count(*) FROM staged WHERE status = 'fail') = 0
