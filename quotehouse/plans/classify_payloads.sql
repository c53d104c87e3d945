-- Every landed response labelled by its top-level keys; first match wins.
SELECT symbol, ingest_date, fetched_at, status, status IN ('rate_limited', 'quota_exhausted') AS retryable
FROM (SELECT *, CASE
      WHEN NOT coalesce(json_valid(body), false) OR json_type(body) <> 'OBJECT' THEN 'unexpected'
      WHEN list_contains(json_keys(body), 'Note') THEN 'rate_limited'
      WHEN list_contains(json_keys(body), 'Information') THEN
        CASE WHEN lower(json_extract_string(body, '$.Information')) LIKE '%demo%'
               OR lower(json_extract_string(body, '$.Information')) LIKE '%api key%'
             THEN 'bad_key' ELSE 'quota_exhausted' END
      WHEN NOT list_contains(json_keys(body), 'Time Series (Daily)') THEN 'unexpected'
      ELSE 'ok' END AS status FROM quote_responses)
