-- The 39 core rules over the dimensions and facts (price fact as a full refresh).
SELECT model, check_name, column_name, failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM (
SELECT 0 AS rule_no, 'dim_stocks' AS model, 'unique' AS check_name, 'symbol' AS column_name, CAST((SELECT count(*) FROM (SELECT symbol FROM stocks x WHERE symbol IS NOT NULL GROUP BY symbol HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 1 AS rule_no, 'dim_stocks' AS model, 'not_null' AS check_name, 'symbol' AS column_name, CAST((SELECT count(*) FILTER (WHERE symbol IS NULL) FROM stocks x) AS BIGINT) AS failures
UNION ALL
SELECT 2 AS rule_no, 'dim_stocks' AS model, 'not_null' AS check_name, 'company_name' AS column_name, CAST((SELECT count(*) FILTER (WHERE company_name IS NULL) FROM stocks x) AS BIGINT) AS failures
UNION ALL
SELECT 3 AS rule_no, 'dim_stocks' AS model, 'not_null' AS check_name, 'sector' AS column_name, CAST((SELECT count(*) FILTER (WHERE sector IS NULL) FROM stocks x) AS BIGINT) AS failures
UNION ALL
SELECT 4 AS rule_no, 'dim_stocks' AS model, 'not_null' AS check_name, 'exchange' AS column_name, CAST((SELECT count(*) FILTER (WHERE exchange IS NULL) FROM stocks x) AS BIGINT) AS failures
UNION ALL
SELECT 5 AS rule_no, 'dim_accounts' AS model, 'unique' AS check_name, 'account_id' AS column_name, CAST((SELECT count(*) FROM (SELECT account_id FROM accounts x WHERE account_id IS NOT NULL GROUP BY account_id HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 6 AS rule_no, 'dim_accounts' AS model, 'not_null' AS check_name, 'account_id' AS column_name, CAST((SELECT count(*) FILTER (WHERE account_id IS NULL) FROM accounts x) AS BIGINT) AS failures
UNION ALL
SELECT 7 AS rule_no, 'dim_accounts' AS model, 'not_null' AS check_name, 'account_type' AS column_name, CAST((SELECT count(*) FILTER (WHERE account_type IS NULL) FROM accounts x) AS BIGINT) AS failures
UNION ALL
SELECT 8 AS rule_no, 'dim_accounts' AS model, 'not_null' AS check_name, 'balance' AS column_name, CAST((SELECT count(*) FILTER (WHERE balance IS NULL) FROM accounts x) AS BIGINT) AS failures
UNION ALL
SELECT 9 AS rule_no, 'dim_accounts' AS model, 'accepted_values' AS check_name, 'account_type' AS column_name, CAST((SELECT count(DISTINCT account_type) FROM accounts x WHERE account_type IS NOT NULL AND account_type NOT IN ('individual', 'institutional')) AS BIGINT) AS failures
UNION ALL
SELECT 10 AS rule_no, 'dim_accounts' AS model, 'positive' AS check_name, 'balance' AS column_name, CAST((SELECT count(*) FILTER (WHERE balance <= 0) FROM accounts x) AS BIGINT) AS failures
UNION ALL
SELECT 11 AS rule_no, 'fct_orders' AS model, 'unique' AS check_name, 'order_id' AS column_name, CAST((SELECT count(*) FROM (SELECT order_id FROM (SELECT order_id, account_id, symbol, order_type, quantity, price,
       CAST(quantity * price AS DECIMAL(21, 2)) AS order_amount, status, created_at
FROM stock_orders) x WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 12 AS rule_no, 'fct_orders' AS model, 'not_null' AS check_name, 'order_id' AS column_name, CAST((SELECT count(*) FILTER (WHERE order_id IS NULL) FROM (SELECT order_id, account_id, symbol, order_type, quantity, price,
       CAST(quantity * price AS DECIMAL(21, 2)) AS order_amount, status, created_at
FROM stock_orders) x) AS BIGINT) AS failures
UNION ALL
SELECT 13 AS rule_no, 'fct_orders' AS model, 'not_null' AS check_name, 'account_id' AS column_name, CAST((SELECT count(*) FILTER (WHERE account_id IS NULL) FROM (SELECT order_id, account_id, symbol, order_type, quantity, price,
       CAST(quantity * price AS DECIMAL(21, 2)) AS order_amount, status, created_at
FROM stock_orders) x) AS BIGINT) AS failures
UNION ALL
SELECT 14 AS rule_no, 'fct_orders' AS model, 'not_null' AS check_name, 'symbol' AS column_name, CAST((SELECT count(*) FILTER (WHERE symbol IS NULL) FROM (SELECT order_id, account_id, symbol, order_type, quantity, price,
       CAST(quantity * price AS DECIMAL(21, 2)) AS order_amount, status, created_at
FROM stock_orders) x) AS BIGINT) AS failures
UNION ALL
SELECT 15 AS rule_no, 'fct_orders' AS model, 'not_null' AS check_name, 'quantity' AS column_name, CAST((SELECT count(*) FILTER (WHERE quantity IS NULL) FROM (SELECT order_id, account_id, symbol, order_type, quantity, price,
       CAST(quantity * price AS DECIMAL(21, 2)) AS order_amount, status, created_at
FROM stock_orders) x) AS BIGINT) AS failures
UNION ALL
SELECT 16 AS rule_no, 'fct_orders' AS model, 'not_null' AS check_name, 'price' AS column_name, CAST((SELECT count(*) FILTER (WHERE price IS NULL) FROM (SELECT order_id, account_id, symbol, order_type, quantity, price,
       CAST(quantity * price AS DECIMAL(21, 2)) AS order_amount, status, created_at
FROM stock_orders) x) AS BIGINT) AS failures
UNION ALL
SELECT 17 AS rule_no, 'fct_orders' AS model, 'relationships' AS check_name, 'account_id' AS column_name, CAST((SELECT count(*) FROM (SELECT order_id, account_id, symbol, order_type, quantity, price,
       CAST(quantity * price AS DECIMAL(21, 2)) AS order_amount, status, created_at
FROM stock_orders) x WHERE x.account_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM accounts p WHERE p.account_id = x.account_id)) AS BIGINT) AS failures
UNION ALL
SELECT 18 AS rule_no, 'fct_orders' AS model, 'relationships' AS check_name, 'symbol' AS column_name, CAST((SELECT count(*) FROM (SELECT order_id, account_id, symbol, order_type, quantity, price,
       CAST(quantity * price AS DECIMAL(21, 2)) AS order_amount, status, created_at
FROM stock_orders) x WHERE x.symbol IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stocks p WHERE p.symbol = x.symbol)) AS BIGINT) AS failures
UNION ALL
SELECT 19 AS rule_no, 'fct_orders' AS model, 'positive' AS check_name, 'quantity' AS column_name, CAST((SELECT count(*) FILTER (WHERE quantity <= 0) FROM (SELECT order_id, account_id, symbol, order_type, quantity, price,
       CAST(quantity * price AS DECIMAL(21, 2)) AS order_amount, status, created_at
FROM stock_orders) x) AS BIGINT) AS failures
UNION ALL
SELECT 20 AS rule_no, 'fct_orders' AS model, 'positive' AS check_name, 'price' AS column_name, CAST((SELECT count(*) FILTER (WHERE price <= 0) FROM (SELECT order_id, account_id, symbol, order_type, quantity, price,
       CAST(quantity * price AS DECIMAL(21, 2)) AS order_amount, status, created_at
FROM stock_orders) x) AS BIGINT) AS failures
UNION ALL
SELECT 21 AS rule_no, 'fct_trades' AS model, 'unique' AS check_name, 'trade_id' AS column_name, CAST((SELECT count(*) FROM (SELECT trade_id FROM trades x WHERE trade_id IS NOT NULL GROUP BY trade_id HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL
SELECT 22 AS rule_no, 'fct_trades' AS model, 'not_null' AS check_name, 'trade_id' AS column_name, CAST((SELECT count(*) FILTER (WHERE trade_id IS NULL) FROM trades x) AS BIGINT) AS failures
UNION ALL
SELECT 23 AS rule_no, 'fct_trades' AS model, 'not_null' AS check_name, 'account_id' AS column_name, CAST((SELECT count(*) FILTER (WHERE account_id IS NULL) FROM trades x) AS BIGINT) AS failures
UNION ALL
SELECT 24 AS rule_no, 'fct_trades' AS model, 'not_null' AS check_name, 'symbol' AS column_name, CAST((SELECT count(*) FILTER (WHERE symbol IS NULL) FROM trades x) AS BIGINT) AS failures
UNION ALL
SELECT 25 AS rule_no, 'fct_trades' AS model, 'not_null' AS check_name, 'total_amount' AS column_name, CAST((SELECT count(*) FILTER (WHERE total_amount IS NULL) FROM trades x) AS BIGINT) AS failures
UNION ALL
SELECT 26 AS rule_no, 'fct_trades' AS model, 'relationships' AS check_name, 'account_id' AS column_name, CAST((SELECT count(*) FROM trades x WHERE x.account_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM accounts p WHERE p.account_id = x.account_id)) AS BIGINT) AS failures
UNION ALL
SELECT 27 AS rule_no, 'fct_trades' AS model, 'relationships' AS check_name, 'symbol' AS column_name, CAST((SELECT count(*) FROM trades x WHERE x.symbol IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stocks p WHERE p.symbol = x.symbol)) AS BIGINT) AS failures
UNION ALL
SELECT 28 AS rule_no, 'fct_trades' AS model, 'positive' AS check_name, 'total_amount' AS column_name, CAST((SELECT count(*) FILTER (WHERE total_amount <= 0) FROM trades x) AS BIGINT) AS failures
UNION ALL
SELECT 29 AS rule_no, 'fct_daily_prices' AS model, 'unique' AS check_name, 'price_id' AS column_name, CAST((SELECT count(*) FROM (SELECT price_id FROM (SELECT price_id, symbol, price_date, open_price, high_price, low_price, close_price, volume,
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
SELECT 30 AS rule_no, 'fct_daily_prices' AS model, 'not_null' AS check_name, 'price_id' AS column_name, CAST((SELECT count(*) FILTER (WHERE price_id IS NULL) FROM (SELECT price_id, symbol, price_date, open_price, high_price, low_price, close_price, volume,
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
SELECT 31 AS rule_no, 'fct_daily_prices' AS model, 'not_null' AS check_name, 'symbol' AS column_name, CAST((SELECT count(*) FILTER (WHERE symbol IS NULL) FROM (SELECT price_id, symbol, price_date, open_price, high_price, low_price, close_price, volume,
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
SELECT 32 AS rule_no, 'fct_daily_prices' AS model, 'not_null' AS check_name, 'price_date' AS column_name, CAST((SELECT count(*) FILTER (WHERE price_date IS NULL) FROM (SELECT price_id, symbol, price_date, open_price, high_price, low_price, close_price, volume,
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
SELECT 33 AS rule_no, 'fct_daily_prices' AS model, 'relationships' AS check_name, 'symbol' AS column_name, CAST((SELECT count(*) FROM (SELECT price_id, symbol, price_date, open_price, high_price, low_price, close_price, volume,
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
SELECT 34 AS rule_no, 'fct_daily_prices' AS model, 'positive' AS check_name, 'open_price' AS column_name, CAST((SELECT count(*) FILTER (WHERE open_price <= 0) FROM (SELECT price_id, symbol, price_date, open_price, high_price, low_price, close_price, volume,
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
SELECT 35 AS rule_no, 'fct_daily_prices' AS model, 'positive' AS check_name, 'high_price' AS column_name, CAST((SELECT count(*) FILTER (WHERE high_price <= 0) FROM (SELECT price_id, symbol, price_date, open_price, high_price, low_price, close_price, volume,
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
SELECT 36 AS rule_no, 'fct_daily_prices' AS model, 'positive' AS check_name, 'low_price' AS column_name, CAST((SELECT count(*) FILTER (WHERE low_price <= 0) FROM (SELECT price_id, symbol, price_date, open_price, high_price, low_price, close_price, volume,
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
SELECT 37 AS rule_no, 'fct_daily_prices' AS model, 'positive' AS check_name, 'close_price' AS column_name, CAST((SELECT count(*) FILTER (WHERE close_price <= 0) FROM (SELECT price_id, symbol, price_date, open_price, high_price, low_price, close_price, volume,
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
SELECT 38 AS rule_no, 'fct_daily_prices' AS model, 'positive' AS check_name, 'volume' AS column_name, CAST((SELECT count(*) FILTER (WHERE volume <= 0) FROM (SELECT price_id, symbol, price_date, open_price, high_price, low_price, close_price, volume,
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
) ORDER BY rule_no
