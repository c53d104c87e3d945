WITH days AS (
  SELECT symbol, price_date, close_price::DOUBLE AS c FROM daily_prices
  WHERE close_price > 0 AND symbol IN (SELECT symbol FROM stocks)
  QUALIFY row_number() OVER (PARTITION BY symbol, price_date ORDER BY id DESC) = 1),
moves AS (
  SELECT symbol, price_date, 100 * (c / lag(c) OVER w - 1) AS r, 100 * (1 - c / max(c) OVER w) AS fall
  FROM days WINDOW w AS (PARTITION BY symbol ORDER BY price_date)),
market AS (SELECT price_date, avg(r) AS m FROM moves WHERE r IS NOT NULL GROUP BY price_date),
per_stock AS (
  SELECT symbol, count(r) AS n, stddev_samp(r) AS volatility, max(fall) AS fall,
         CASE WHEN max(m) FILTER (r IS NOT NULL) - min(m) FILTER (r IS NOT NULL) > 1e-12
              THEN regr_slope(r, m) END AS beta
  FROM moves LEFT JOIN market USING (price_date) GROUP BY symbol)
SELECT s.symbol, coalesce(n, 0) AS return_days, volatility AS volatility_pct,
       fall AS max_drawdown_pct, beta
FROM stocks s LEFT JOIN per_stock USING (symbol)
