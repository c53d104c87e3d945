-- Raw bars the incremental fact never picks up, with the first run's mark.
SELECT id AS price_id, symbol, price_date, created_at,
       (SELECT max(price_date) FROM (SELECT * FROM daily_prices WHERE created_at < TIMESTAMP '2024-11-16 00:00:00')) AS watermark
FROM daily_prices WHERE id NOT IN (SELECT id FROM daily_prices
   WHERE id IN (SELECT id FROM (SELECT * FROM daily_prices WHERE created_at < TIMESTAMP '2024-11-16 00:00:00'))
      OR price_date > (SELECT max(price_date) FROM (SELECT * FROM daily_prices WHERE created_at < TIMESTAMP '2024-11-16 00:00:00')))
