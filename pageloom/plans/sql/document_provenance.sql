WITH staged AS (
    SELECT source_key, request_id, endpoint, requested_at, prompt FROM @replies
    WHERE status_code = 200 AND source_key IS NOT NULL AND doc IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY source_key ORDER BY requested_at DESC, request_id DESC) = 1
), shown AS (SELECT *, 'Source URL: ' || url || e'\n\nHTML:\n' || html AS message FROM @captures)
SELECT s.source_key, s.request_id, s.endpoint, s.requested_at, c.caller_id, c.model_name, c.cost,
       used.fetch_id, used.fetched_at,
       CASE WHEN prompt IS NULL THEN 'no_prompt'
            WHEN used.fetch_id IS NULL THEN 'no_capture'
            WHEN newest.message = prompt THEN 'current'
            ELSE 'stale' END AS state
FROM staged s
LEFT JOIN @priced_calls c ON c.request_id = s.request_id
LEFT JOIN shown newest ON newest.source_key = s.source_key AND newest.recency = 1
LEFT JOIN shown used ON used.source_key = s.source_key AND used.message = prompt AND used.fetched_at <= s.requested_at
QUALIFY row_number() OVER (PARTITION BY s.source_key ORDER BY used.recency) = 1
