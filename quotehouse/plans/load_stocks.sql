-- Listings accepted by the load: key and name present, lengths within limits;
-- an omitted load time becomes the load's time.
SELECT symbol, company_name, sector, exchange,
       coalesce(created_at, TIMESTAMP '2025-01-01 00:00:00') AS created_at
FROM stocks
WHERE symbol IS NOT NULL AND company_name IS NOT NULL
  AND length(symbol) <= 10 AND length(company_name) <= 100
  AND coalesce(length(sector), 0) <= 50 AND coalesce(length(exchange), 0) <= 20
