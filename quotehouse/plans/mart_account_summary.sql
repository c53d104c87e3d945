-- Every account with its trade count, summed amount and first/last trade time.
SELECT a.account_id, a.user_name, a.account_type, a.balance,
       CAST(coalesce(t.total_trades, 0) AS BIGINT) AS total_trades,
       CAST(coalesce(t.total_traded_amount, 0) AS DECIMAL(25, 2)) AS total_traded_amount,
       t.first_trade_at, t.last_trade_at
FROM accounts a
LEFT JOIN (
  SELECT account_id, count(trade_id) AS total_trades, sum(total_amount) AS total_traded_amount,
         min(traded_at) AS first_trade_at, max(traded_at) AS last_trade_at
  FROM trades GROUP BY account_id
) t ON a.account_id = t.account_id
