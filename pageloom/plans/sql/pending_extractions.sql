WITH current_pages AS (
    SELECT source_key, url, fetch_id, 'Source URL: ' || url || e'\n\nHTML:\n' || html AS expected
    FROM @listed LEFT JOIN @captures USING (source_key, url)
    QUALIFY row_number() OVER (PARTITION BY source_key ORDER BY recency) = 1
)
SELECT source_key, url, fetch_id,
       CASE WHEN fetch_id IS NULL THEN 'needs_fetch'
            WHEN bool_or(status_code = 200 AND prompt = expected) THEN 'done'
            WHEN bool_or(status_code = 200) THEN 'changed'
            WHEN count(request_id) > 0 THEN 'retry'
            ELSE 'new' END AS state
FROM current_pages LEFT JOIN @replies USING (source_key)
GROUP BY source_key, url, fetch_id
