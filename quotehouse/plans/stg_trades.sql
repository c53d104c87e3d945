-- Trades passed through, the stored amount kept.
SELECT trade_id, order_id, account_id, symbol, trade_type, quantity, price, total_amount, traded_at
FROM trades
