-- Daily runs from 2024-11-01 through 2025-03-31 in closed form: a row loaded by the
-- first day with data is in; a later row is in when dated after the greatest
-- price_date of all rows loaded on earlier days.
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
  FROM (
  SELECT r.* FROM (SELECT *, CAST(created_at AS DATE) AS ld FROM daily_prices
                   WHERE created_at IS NOT NULL AND CAST(created_at AS DATE) <= DATE '2025-03-31') r
  WHERE r.ld <= (SELECT greatest(DATE '2024-11-01', min(CAST(created_at AS DATE))) FROM daily_prices
                 WHERE created_at IS NOT NULL)
     OR r.price_date > (SELECT max(p.price_date) FROM daily_prices p
                        WHERE p.created_at IS NOT NULL AND CAST(p.created_at AS DATE) < r.ld)
)
)
