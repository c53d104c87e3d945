-- Reasons of one row; a missing parent is one that isn't among the rows kept.
WITH s AS (SELECT *, list_filter([
    CASE WHEN sector IS NULL THEN 'not_null:sector'
         WHEN sector NOT IN ('Technology', 'Finance', 'Healthcare', 'Energy', 'Consumer Discretionary',
                             'Consumer Staples') THEN 'accepted_values:sector' END,
    CASE WHEN exchange IS NULL THEN 'not_null:exchange'
         WHEN exchange NOT IN ('NASDAQ', 'NYSE') THEN 'accepted_values:exchange' END],
    lambda x: x IS NOT NULL) AS reasons FROM stocks),
a AS (SELECT *, list_filter([
    CASE WHEN account_type IS NULL THEN 'not_null:account_type'
         WHEN account_type NOT IN ('individual', 'institutional') THEN 'accepted_values:account_type' END,
    CASE WHEN balance IS NULL THEN 'not_null:balance' WHEN balance <= 0 THEN 'positive:balance' END],
    lambda x: x IS NOT NULL) AS reasons FROM accounts),
o AS (SELECT *, list_filter([
    CASE WHEN account_id IS NULL THEN 'not_null:account_id'
         WHEN account_id NOT IN (SELECT account_id FROM a WHERE reasons = []) THEN 'relationships:account_id' END,
    CASE WHEN symbol IS NULL THEN 'not_null:symbol'
         WHEN symbol NOT IN (SELECT symbol FROM s WHERE reasons = []) THEN 'relationships:symbol' END,
    CASE WHEN order_type IS NULL THEN 'not_null:order_type'
         WHEN order_type NOT IN ('buy', 'sell') THEN 'accepted_values:order_type' END,
    CASE WHEN status IS NULL THEN 'not_null:status'
         WHEN status NOT IN ('filled', 'cancelled', 'partial') THEN 'accepted_values:status' END,
    CASE WHEN quantity IS NULL THEN 'not_null:quantity' WHEN quantity <= 0 THEN 'positive:quantity' END,
    CASE WHEN price IS NULL THEN 'not_null:price' WHEN price <= 0 THEN 'positive:price' END,
    CASE WHEN quantity * price <= 0 THEN 'positive:order_amount' END],
    lambda x: x IS NOT NULL) AS reasons FROM (SELECT DISTINCT * FROM stock_orders)),
t AS (SELECT *, list_filter([
    CASE WHEN order_id IS NULL THEN 'not_null:order_id'
         WHEN order_id NOT IN (SELECT order_id FROM o WHERE reasons = []) THEN 'relationships:order_id' END,
    CASE WHEN account_id IS NULL THEN 'not_null:account_id'
         WHEN account_id NOT IN (SELECT account_id FROM a WHERE reasons = []) THEN 'relationships:account_id' END,
    CASE WHEN symbol IS NULL THEN 'not_null:symbol'
         WHEN symbol NOT IN (SELECT symbol FROM s WHERE reasons = []) THEN 'relationships:symbol' END,
    CASE WHEN trade_type IS NULL THEN 'not_null:trade_type'
         WHEN trade_type NOT IN ('buy', 'sell') THEN 'accepted_values:trade_type' END,
    CASE WHEN quantity IS NULL THEN 'not_null:quantity' WHEN quantity <= 0 THEN 'positive:quantity' END,
    CASE WHEN price IS NULL THEN 'not_null:price' WHEN price <= 0 THEN 'positive:price' END,
    CASE WHEN total_amount IS NULL THEN 'not_null:total_amount'
         WHEN total_amount <= 0 THEN 'positive:total_amount' END],
    lambda x: x IS NOT NULL) AS reasons FROM (SELECT DISTINCT * FROM trades)),
p AS (SELECT *, list_filter([
    CASE WHEN symbol NOT IN (SELECT symbol FROM s WHERE reasons = []) THEN 'relationships:symbol' END,
    CASE WHEN open_price IS NULL THEN 'not_null:open_price' WHEN open_price <= 0 THEN 'positive:open_price' END,
    CASE WHEN high_price IS NULL THEN 'not_null:high_price' WHEN high_price <= 0 THEN 'positive:high_price' END,
    CASE WHEN low_price IS NULL THEN 'not_null:low_price' WHEN low_price <= 0 THEN 'positive:low_price' END,
    CASE WHEN close_price IS NULL THEN 'not_null:close_price' WHEN close_price <= 0 THEN 'positive:close_price' END,
    CASE WHEN volume IS NULL THEN 'not_null:volume' WHEN volume <= 0 THEN 'positive:volume' END],
    lambda x: x IS NOT NULL) AS reasons FROM daily_prices)
SELECT model, row_key, list_sort(reasons) AS reasons FROM (
    SELECT 'stg_stocks' AS model, symbol AS row_key, reasons FROM s
    UNION ALL SELECT 'stg_accounts', account_id, reasons FROM a
    UNION ALL SELECT 'stg_orders', order_id, reasons FROM o
    UNION ALL SELECT 'stg_trades', trade_id, reasons FROM t
    UNION ALL SELECT 'stg_daily_prices', id::VARCHAR, reasons FROM p)
WHERE reasons <> []
