-- Latest load time per raw table, its age in hours at 2025-01-02 12:00, and status.
WITH l AS (
  SELECT 'stocks' AS table_name, max(created_at) AS latest_loaded_at FROM stocks
  UNION ALL SELECT 'accounts', max(created_at) FROM accounts
  UNION ALL SELECT 'stock_orders', max(created_at) FROM stock_orders
  UNION ALL SELECT 'trades', max(traded_at) FROM trades
  UNION ALL SELECT 'daily_prices', max(created_at) FROM daily_prices
)
SELECT table_name, latest_loaded_at,
       CAST(epoch_us(TIMESTAMP '2025-01-02 12:00:00') - epoch_us(latest_loaded_at) AS DOUBLE) / 3600000000 AS age_hours,
       CASE WHEN latest_loaded_at IS NULL OR (epoch_us(TIMESTAMP '2025-01-02 12:00:00') - epoch_us(latest_loaded_at)) > 48 * 3600000000 THEN 'error'
            WHEN (epoch_us(TIMESTAMP '2025-01-02 12:00:00') - epoch_us(latest_loaded_at)) > 24 * 3600000000 THEN 'warn'
            ELSE 'pass' END AS status
FROM l
