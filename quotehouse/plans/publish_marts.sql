-- Rows held by each of the four marts.
SELECT 'mart_account_summary' AS mart, CAST(count(*) AS BIGINT) AS row_count FROM (SELECT a.account_id, a.user_name, a.account_type, a.balance,
       CAST(coalesce(t.total_trades, 0) AS BIGINT) AS total_trades,
       CAST(coalesce(t.total_traded_amount, 0) AS DECIMAL(25, 2)) AS total_traded_amount,
       t.first_trade_at, t.last_trade_at
FROM accounts a
LEFT JOIN (
  SELECT account_id, count(trade_id) AS total_trades, sum(total_amount) AS total_traded_amount,
         min(traded_at) AS first_trade_at, max(traded_at) AS last_trade_at
  FROM trades GROUP BY account_id
) t ON a.account_id = t.account_id)
UNION ALL
SELECT 'mart_daily_trading' AS mart, CAST(count(*) AS BIGINT) AS row_count FROM (SELECT d.trade_date, d.symbol, s.company_name, s.sector, s.exchange,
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
LEFT JOIN stocks s ON d.symbol = s.symbol)
UNION ALL
SELECT 'mart_stock_performance' AS mart, CAST(count(*) AS BIGINT) AS row_count FROM (WITH bars AS (
  SELECT symbol, price_date, open_price, close_price, high_price, low_price, volume,
         CAST(round(close_price * 100) AS HUGEINT) AS close_c
  FROM daily_prices
), stats AS (
  SELECT symbol, max(price_date) AS latest_price_date,
         arg_max_null(open_price, price_date) AS lo_open, arg_max_null(close_price, price_date) AS lo_close,
         sum(close_c) AS cs, count(close_c) AS cn,
         max(high_price) AS all_time_high, min(low_price) AS all_time_low,
         sum(volume) AS total_volume
  FROM bars GROUP BY symbol
), latest AS (
  SELECT *, CAST(round((lo_close - lo_open) * 100) AS HUGEINT) * 1000000 AS n,
         CAST(round(lo_open * 100) AS HUGEINT) AS d
  FROM stats
)
SELECT s.symbol, s.company_name, s.sector, s.exchange, l.latest_price_date,
       l.lo_close AS latest_close_price,
       CAST(l.lo_close - l.lo_open AS DECIMAL(11, 2)) AS latest_price_change,
       CASE WHEN l.d IS NULL OR l.d = 0 OR l.n IS NULL THEN NULL
            ELSE CAST(CAST(sign(l.n) * sign(l.d) * ((2 * abs(l.n) + abs(l.d)) // (2 * abs(l.d)))
                           AS DECIMAL(38, 0)) * 0.0001 AS DECIMAL(20, 4)) END
         AS latest_price_change_pct,
       CASE WHEN l.cn > 0 THEN CAST(CAST(sign(l.cs) * ((2 * abs(l.cs) * 10000 + l.cn) // (2 * l.cn))
                                         AS DECIMAL(38, 0)) * 0.000001 AS DECIMAL(38, 6)) END
         AS avg_close_price,
       l.all_time_high, l.all_time_low, CAST(l.total_volume AS BIGINT) AS total_volume
FROM stocks s LEFT JOIN latest l ON s.symbol = l.symbol)
UNION ALL
SELECT 'mart_sector_performance' AS mart, CAST(count(*) AS BIGINT) AS row_count FROM (WITH bars AS (
  SELECT symbol, price_date, high_price, low_price, volume,
         CAST(round(close_price * 100) AS HUGEINT) AS close_c,
         CAST(round((close_price - open_price) * 100) AS HUGEINT) * 1000000 AS n,
         CAST(round(open_price * 100) AS HUGEINT) AS d
  FROM daily_prices
), pct AS (
  SELECT *, CASE WHEN d IS NULL OR d = 0 OR n IS NULL THEN NULL
                 ELSE sign(n) * sign(d) * ((2 * abs(n) + abs(d)) // (2 * abs(d))) END AS p4
  FROM bars
), stats AS (
  SELECT symbol, sum(close_c) AS cs, count(close_c) AS cn, max(high_price) AS hi,
         min(low_price) AS lo, sum(volume) AS vol,
         sum(CASE WHEN price_date >= DATE '2024-10-30' THEN volume END) AS rvol,
         sum(CASE WHEN price_date >= DATE '2024-10-30' THEN p4 END) AS ps,
         count(CASE WHEN price_date >= DATE '2024-10-30' THEN p4 END) AS pn,
         stddev_samp(CASE WHEN price_date >= DATE '2024-10-30' THEN CAST(p4 AS DOUBLE) / 10000 END) AS vola
  FROM pct GROUP BY symbol
), per AS (
  SELECT s.sector, s.exchange, s.symbol,
         CASE WHEN t.cn > 0 THEN sign(t.cs) * ((2 * abs(t.cs) * CAST(10000000000000000 AS HUGEINT) + t.cn) // (2 * t.cn)) END AS mc,
         t.hi, t.lo, t.vol, t.rvol,
         CASE WHEN t.pn > 0 THEN sign(t.ps) * ((2 * abs(t.ps) * CAST(100000000000000 AS HUGEINT) + t.pn) // (2 * t.pn)) END AS mr,
         t.vola
  FROM stocks s LEFT JOIN stats t ON s.symbol = t.symbol
), agg AS (
  SELECT sector, exchange, count(*) AS stock_count,
         sum(mc) AS smc, count(mc) AS nmc, max(hi) AS hi, min(lo) AS lo,
         sum(vol) AS vol, sum(rvol) AS rvol, sum(mr) AS smr, count(mr) AS nmr,
         avg(vola) AS vola
  FROM per GROUP BY sector, exchange
)
SELECT sector, exchange, CAST(stock_count AS BIGINT) AS stock_count,
       CASE WHEN nmc > 0 THEN CAST(CAST(sign(smc) * ((2 * abs(smc) + nmc * CAST(10000000000000000 AS HUGEINT))
                                   // (2 * nmc * CAST(10000000000000000 AS HUGEINT))) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(38, 2)) END
         AS sector_avg_price,
       CAST(hi AS DECIMAL(10, 2)) AS sector_all_time_high,
       CAST(lo AS DECIMAL(10, 2)) AS sector_all_time_low,
       CAST(vol AS BIGINT) AS total_volume, CAST(rvol AS BIGINT) AS recent_30d_volume,
       CASE WHEN nmr > 0 THEN CAST(CAST(sign(smr) * ((2 * abs(smr) + nmr * CAST(100000000000000 AS HUGEINT))
                                   // (2 * nmr * CAST(100000000000000 AS HUGEINT))) AS DECIMAL(38, 0)) * 0.0001 AS DECIMAL(38, 4)) END
         AS avg_daily_return_pct,
       round(vola, 4) AS avg_volatility_pct
FROM agg)
