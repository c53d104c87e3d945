-- Bars breaking: high < low, high < open, or low > close.
SELECT id AS price_id FROM daily_prices
WHERE coalesce(high_price < low_price OR high_price < open_price OR low_price > close_price, false)
