SELECT t.account_id, t.symbol,
       coalesce(sum(CASE WHEN trade_type = 'buy' THEN quantity ELSE -quantity END), 0)::BIGINT AS net_quantity,
       coalesce(sum(CASE WHEN trade_type = 'buy' THEN total_amount ELSE -total_amount END), 0) AS net_amount,
       any_value(close_price) AS latest_close_price,
       coalesce(sum(CASE WHEN trade_type = 'buy' THEN quantity ELSE -quantity END), 0)
         ::DECIMAL(18, 0) * any_value(close_price) AS market_value
FROM (SELECT DISTINCT * FROM trades WHERE trade_type IN ('buy', 'sell')
      AND account_id IS NOT NULL AND symbol IS NOT NULL) t
LEFT JOIN (SELECT symbol, close_price FROM daily_prices
           QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY price_date DESC, id DESC) = 1) p
  ON p.symbol = t.symbol
GROUP BY t.account_id, t.symbol
