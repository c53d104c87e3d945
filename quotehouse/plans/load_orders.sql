-- Orders accepted by the load against the loaded accounts and listings.
WITH o AS (SELECT DISTINCT * FROM stock_orders),
acc AS (SELECT account_id FROM (SELECT account_id, user_name, email, account_type, balance,
       coalesce(created_at, TIMESTAMP '2025-01-01 00:00:00') AS created_at
FROM accounts
WHERE account_id IS NOT NULL AND user_name IS NOT NULL
  AND length(account_id) <= 20 AND length(user_name) <= 100
  AND coalesce(length(email), 0) <= 100 AND coalesce(length(account_type), 0) <= 20
)),
stk AS (SELECT symbol FROM (SELECT symbol, company_name, sector, exchange,
       coalesce(created_at, TIMESTAMP '2025-01-01 00:00:00') AS created_at
FROM stocks
WHERE symbol IS NOT NULL AND company_name IS NOT NULL
  AND length(symbol) <= 10 AND length(company_name) <= 100
  AND coalesce(length(sector), 0) <= 50 AND coalesce(length(exchange), 0) <= 20
)),
checked AS (
  SELECT o.*, list_sort(list_filter([
      CASE WHEN order_id IS NULL THEN 'null_key' END,
      CASE WHEN length(order_id) > 20 THEN 'too_long:order_id' END,
      CASE WHEN length(account_id) > 20 THEN 'too_long:account_id' END,
      CASE WHEN length(symbol) > 10 THEN 'too_long:symbol' END,
      CASE WHEN length(order_type) > 10 THEN 'too_long:order_type' END,
      CASE WHEN length(status) > 20 THEN 'too_long:status' END,
      CASE WHEN account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM acc) THEN 'missing_parent:account_id' END,
      CASE WHEN symbol IS NOT NULL AND symbol NOT IN (SELECT symbol FROM stk) THEN 'missing_parent:symbol' END
  ], lambda x: x IS NOT NULL)) AS reasons
  FROM o
)
SELECT order_id, account_id, symbol, order_type, quantity, price, status, created_at
FROM checked WHERE len(reasons) = 0
