-- Accounts passed through unchanged.
SELECT account_id, user_name, email, account_type, balance, created_at FROM accounts
