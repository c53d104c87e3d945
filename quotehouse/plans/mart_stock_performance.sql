-- Per stock: latest bar and its change, exact mean close to 6 places, extremes
-- and volume; unpriced stocks keep NULL metrics.
WITH bars AS (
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
FROM stocks s LEFT JOIN latest l ON s.symbol = l.symbol
