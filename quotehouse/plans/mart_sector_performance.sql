-- Per (sector, exchange) as of 2024-11-29: per-stock measures first, then
-- unweighted means of them. Means are carried as integers in units of 1e-18
-- and rounded half away from zero at the end.
WITH bars AS (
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
FROM agg
ORDER BY total_volume DESC NULLS FIRST
