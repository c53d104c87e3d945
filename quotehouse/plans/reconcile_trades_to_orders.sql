-- Trades that disagree with their order (each row once), with sorted problem codes.
WITH t AS (SELECT DISTINCT * FROM trades), o AS (SELECT DISTINCT * FROM stock_orders)
SELECT trade_id, problems FROM (
  SELECT t.trade_id,
    CASE WHEN o.order_id IS NULL THEN ['missing_order'] ELSE list_sort(list_filter([
      CASE WHEN t.account_id IS DISTINCT FROM o.account_id THEN 'account_mismatch' END,
      CASE WHEN t.symbol IS DISTINCT FROM o.symbol THEN 'symbol_mismatch' END,
      CASE WHEN t.trade_type IS DISTINCT FROM o.order_type THEN 'side_mismatch' END,
      CASE WHEN t.price IS DISTINCT FROM o.price THEN 'price_mismatch' END,
      CASE WHEN coalesce(o.status IN ('filled', 'partial'), false) THEN NULL ELSE 'not_executed' END,
      CASE WHEN coalesce(t.quantity > o.quantity, false) THEN 'quantity_exceeds_order' END,
      CASE WHEN t.total_amount IS DISTINCT FROM t.quantity * t.price THEN 'amount_mismatch' END
    ], lambda x: x IS NOT NULL)) END AS problems
  FROM t LEFT JOIN o ON t.order_id = o.order_id
) WHERE len(problems) > 0
