WITH o AS (SELECT DISTINCT order_id, symbol, status, quantity FROM stock_orders),
q AS (SELECT order_id, sum(quantity) AS traded
      FROM (SELECT DISTINCT trade_id, order_id, quantity FROM trades) GROUP BY order_id),
n AS (SELECT s.symbol, count(o.order_id) AS total_orders,
             count(*) FILTER (status = 'filled') AS filled_orders,
             count(*) FILTER (status = 'partial') AS partial_orders,
             count(*) FILTER (status = 'cancelled') AS cancelled_orders,
             coalesce(sum(quantity), 0)::HUGEINT AS ordered, coalesce(sum(traded), 0)::HUGEINT AS traded
      FROM stocks s LEFT JOIN o ON o.symbol = s.symbol LEFT JOIN q ON q.order_id = o.order_id
      GROUP BY s.symbol)
SELECT symbol, total_orders, filled_orders, partial_orders, cancelled_orders,
       ordered::BIGINT AS ordered_quantity, traded::BIGINT AS traded_quantity,
       CASE WHEN ordered <> 0 THEN
         (sign(traded) * sign(ordered) * ((2 * abs(traded) * 1000000 + abs(ordered)) // (2 * abs(ordered))))
         ::DECIMAL(24, 0) * 0.0001 END AS fill_rate_pct
FROM n
