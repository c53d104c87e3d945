-- Shares are numbered by account and symbol; a sale meets the purchases whose numbers it takes.
WITH counted AS (
  SELECT DISTINCT *, trade_type = 'buy' AS bought FROM trades
  WHERE trade_type IN ('buy', 'sell') AND account_id IS NOT NULL AND symbol IS NOT NULL
    AND quantity > 0 AND price IS NOT NULL AND traded_at IS NOT NULL),
balances AS (
  SELECT *, sum(CASE WHEN bought THEN quantity ELSE -quantity END) OVER w AS balance FROM counted
  WINDOW w AS (PARTITION BY account_id, symbol ORDER BY traded_at, trade_id)),
lacks AS (
  SELECT *, greatest(0, -min(balance) OVER w) AS lacking FROM balances
  WINDOW w AS (PARTITION BY account_id, symbol ORDER BY traded_at, trade_id)),
parts AS (
  SELECT *, lacking - coalesce(lag(lacking) OVER w, 0) AS uncovered FROM lacks
  WINDOW w AS (PARTITION BY account_id, symbol ORDER BY traded_at, trade_id)),
stretches AS (
  SELECT *, quantity - uncovered AS shares, sum(quantity - uncovered) OVER w AS upto FROM parts
  WINDOW w AS (PARTITION BY account_id, symbol, bought ORDER BY traded_at, trade_id)),
drawn AS (
  SELECT s.trade_id AS sell_trade_id, b.trade_id AS buy_trade_id, s.account_id, s.symbol,
         b.traded_at AS bought_at, s.traded_at AS sold_at,
         least(s.upto, b.upto) - greatest(s.upto - s.shares, b.upto - b.shares) AS quantity,
         s.price AS sold_for, b.price AS bought_for
  FROM stretches s JOIN stretches b
    ON b.account_id = s.account_id AND b.symbol = s.symbol AND b.bought AND NOT s.bought
   AND b.upto > s.upto - s.shares AND b.upto - b.shares < s.upto AND s.shares > 0
  UNION ALL
  SELECT trade_id, NULL, account_id, symbol, NULL, traded_at, uncovered, price, NULL
  FROM stretches WHERE uncovered > 0)
SELECT sell_trade_id, buy_trade_id, account_id, symbol, bought_at, sold_at, quantity::BIGINT AS quantity,
       quantity::DECIMAL(14, 0) * sold_for AS proceeds, quantity::DECIMAL(14, 0) * bought_for AS cost,
       quantity::DECIMAL(14, 0) * (sold_for - bought_for) AS gain
FROM drawn
