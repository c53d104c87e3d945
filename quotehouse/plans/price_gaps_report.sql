WITH days AS (SELECT symbol, unnest(generate_series(min(price_date), max(price_date), INTERVAL 1 DAY))::DATE AS d
              FROM daily_prices WHERE symbol IN (SELECT symbol FROM stocks) GROUP BY symbol)
SELECT symbol, d AS missing_date,
       (SELECT count(DISTINCT p.symbol) FROM daily_prices p WHERE p.price_date = days.d) AS symbols_with_bar
FROM days
WHERE isodow(d) <= 5 AND (symbol, d) NOT IN (SELECT (symbol, price_date) FROM daily_prices)
