WITH t AS (SELECT DISTINCT *, CASE WHEN trade_type = 'buy' THEN quantity ELSE -quantity END AS signed
           FROM trades WHERE trade_type IN ('buy', 'sell') AND account_id IS NOT NULL
           AND symbol IS NOT NULL AND traded_at IS NOT NULL),
m AS (SELECT account_id, last_day(month::DATE) AS month_end
      FROM (SELECT account_id, unnest(generate_series(date_trunc('month', min(traded_at)),
                   (SELECT date_trunc('month', max(traded_at)) FROM t), INTERVAL 1 MONTH)) AS month
            FROM t GROUP BY account_id)),
amounts AS (SELECT account_id, last_day(traded_at::DATE) AS month_end,
                   sum(total_amount) FILTER (trade_type = 'buy') AS bought,
                   sum(total_amount) FILTER (trade_type = 'sell') AS sold
            FROM t GROUP BY ALL),
held AS (SELECT m.account_id, month_end, symbol, sum(signed) AS quantity
         FROM m JOIN t ON t.account_id = m.account_id AND t.traded_at < m.month_end + INTERVAL 1 DAY
         GROUP BY ALL),
ends AS (SELECT DISTINCT month_end, symbol FROM held),
prices AS (SELECT e.month_end, e.symbol, p.close_price FROM ends e JOIN daily_prices p
             ON p.symbol = e.symbol AND p.price_date <= e.month_end AND p.close_price IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY e.month_end, e.symbol
                                      ORDER BY p.price_date DESC, p.id DESC) = 1),
worth AS (SELECT account_id, h.month_end, sum(quantity::DECIMAL(18, 0) * close_price) AS value,
                 count(*) FILTER (quantity <> 0 AND close_price IS NULL) AS unpriced
          FROM held h LEFT JOIN prices p ON p.month_end = h.month_end AND p.symbol = h.symbol
          GROUP BY ALL)
SELECT m.account_id, m.month_end, coalesce(bought, 0) AS bought_amount, coalesce(sold, 0) AS sold_amount,
       coalesce(value, 0) AS holdings_value, coalesce(unpriced, 0) AS unpriced_holdings
FROM m LEFT JOIN amounts a ON a.account_id = m.account_id AND a.month_end = m.month_end
LEFT JOIN worth w ON w.account_id = m.account_id AND w.month_end = m.month_end
