-- Per symbol, the bars a full refresh holds that the incremental fact lost.
SELECT symbol, CAST(count(*) AS BIGINT) AS missing_bars, min(price_date) AS first_missing_date,
       max(price_date) AS last_missing_date
FROM daily_prices WHERE id NOT IN (SELECT id FROM daily_prices
   WHERE id IN (SELECT id FROM (SELECT * FROM daily_prices WHERE created_at < TIMESTAMP '2024-11-16 00:00:00'))
      OR price_date > (SELECT max(price_date) FROM (SELECT * FROM daily_prices WHERE created_at < TIMESTAMP '2024-11-16 00:00:00'))) GROUP BY symbol
