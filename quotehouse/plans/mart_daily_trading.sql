-- Trades per day and symbol with stock attributes; the plain mean price is
-- rounded half away from zero in integer cents.
SELECT d.trade_date, d.symbol, s.company_name, s.sector, s.exchange,
       CAST(d.total_trades AS BIGINT) AS total_trades,
       CAST(d.total_quantity AS BIGINT) AS total_quantity,
       CAST(d.total_amount AS DECIMAL(25, 2)) AS total_amount,
       CASE WHEN d.pn = 0 THEN NULL
            ELSE CAST(CAST(sign(d.ps) * ((2 * abs(d.ps) + d.pn) // (2 * d.pn)) AS DECIMAL(38, 0))
                      * 0.01 AS DECIMAL(10, 2)) END AS avg_price
FROM (
  SELECT CAST(traded_at AS DATE) AS trade_date, symbol, count(trade_id) AS total_trades,
         sum(quantity) AS total_quantity, sum(total_amount) AS total_amount,
         sum(CAST(round(price * 100) AS HUGEINT)) AS ps, count(price) AS pn
  FROM trades GROUP BY 1, 2
) d
LEFT JOIN stocks s ON d.symbol = s.symbol
ORDER BY d.trade_date DESC NULLS FIRST, d.total_amount DESC NULLS FIRST
