-- Each symbol's bar with the greatest price_date.
WITH s AS (SELECT price_id, symbol, price_date, open_price, high_price, low_price, close_price, volume,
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
))
SELECT symbol, arg_max_null(price_id, price_date) AS price_id, max(price_date) AS price_date,
       arg_max_null(close_price, price_date) AS close_price, arg_max_null(price_change, price_date) AS price_change,
       arg_max_null(price_change_pct, price_date) AS price_change_pct
FROM s GROUP BY symbol
