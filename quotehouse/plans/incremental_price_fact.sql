-- First run over rows loaded before 2024-11-16, then one daily run over all rows:
-- the first run's rows plus every row dated after its mark.
SELECT price_id, symbol, price_date, open_price, high_price, low_price, close_price, volume,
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
  FROM (SELECT * FROM daily_prices WHERE id IN (SELECT id FROM daily_prices
   WHERE id IN (SELECT id FROM (SELECT * FROM daily_prices WHERE created_at < TIMESTAMP '2024-11-16 00:00:00'))
      OR price_date > (SELECT max(price_date) FROM (SELECT * FROM daily_prices WHERE created_at < TIMESTAMP '2024-11-16 00:00:00'))))
)
