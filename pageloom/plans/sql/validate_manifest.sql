WITH judged AS (
    SELECT *, CASE
        WHEN source_key IS NULL OR regexp_matches(source_key, '^ *$|/') THEN 'bad_key'
        WHEN entry_id < max(entry_id) OVER (PARTITION BY source_key) THEN 'superseded'
        WHEN regexp_full_match(url, '(?i)https?://[^\s\v\pZ]+') THEN 'ok'
        ELSE 'bad_url' END AS verdict
    FROM page_manifest
)
SELECT *, CASE WHEN verdict = 'ok' THEN count(*) OVER (PARTITION BY url, verdict) END AS keys_for_url
FROM judged
