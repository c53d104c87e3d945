-- Listings passed through unchanged.
SELECT symbol, company_name, sector, exchange, created_at FROM stocks
