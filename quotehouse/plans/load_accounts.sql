-- Accounts accepted by the load: key and holder present, lengths within limits;
-- an omitted load time becomes the load's time.
SELECT account_id, user_name, email, account_type, balance,
       coalesce(created_at, TIMESTAMP '2025-01-01 00:00:00') AS created_at
FROM accounts
WHERE account_id IS NOT NULL AND user_name IS NOT NULL
  AND length(account_id) <= 20 AND length(user_name) <= 100
  AND coalesce(length(email), 0) <= 100 AND coalesce(length(account_type), 0) <= 20
