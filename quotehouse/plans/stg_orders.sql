-- Orders of every status with quantity times price.
SELECT order_id, account_id, symbol, order_type, quantity, price,
       CAST(quantity * price AS DECIMAL(21, 2)) AS order_amount, status, created_at
FROM stock_orders
