-- Symbol-days whose latest distinct response is retryable.
WITH r AS (SELECT DISTINCT symbol, ingest_date, fetched_at, body FROM quote_responses),
s AS (SELECT *, CASE
      WHEN NOT coalesce(json_valid(body), false) OR json_type(body) <> 'OBJECT' THEN 'unexpected'
      WHEN list_contains(json_keys(body), 'Note') THEN 'rate_limited'
      WHEN list_contains(json_keys(body), 'Information') THEN
        CASE WHEN lower(json_extract_string(body, '$.Information')) LIKE '%demo%'
               OR lower(json_extract_string(body, '$.Information')) LIKE '%api key%'
             THEN 'bad_key' ELSE 'quota_exhausted' END
      WHEN NOT list_contains(json_keys(body), 'Time Series (Daily)') THEN 'unexpected'
      ELSE 'ok' END AS status FROM r),
g AS (SELECT symbol, ingest_date, arg_max(status, fetched_at) AS status, count(*) AS attempts,
             max(fetched_at) AS last_fetched_at FROM s GROUP BY symbol, ingest_date)
SELECT symbol, ingest_date, status, CAST(attempts AS BIGINT) AS attempts, last_fetched_at
FROM g WHERE status IN ('rate_limited', 'quota_exhausted')
