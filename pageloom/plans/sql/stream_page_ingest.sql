WITH health AS (
    SELECT source_key, count(*) AS n_fetches, count(*) FILTER (failed) AS n_failures,
           last(status_code ORDER BY fetched_at, fetch_id) AS last_status,
           last(failed ORDER BY fetched_at, fetch_id) AS is_failing
    FROM (SELECT *, fetch_id NOT IN (SELECT fetch_id FROM @captures) AS failed FROM page_fetches)
    GROUP BY source_key
)
SELECT health.*, fetch_id AS good_fetch_id, fetched_at AS captured_at, sha256(html) AS html_sha256
FROM health LEFT JOIN @captures c ON c.source_key = health.source_key AND recency = 1
