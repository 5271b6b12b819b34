WITH marked AS (
    SELECT *, html IS DISTINCT FROM lag(html) OVER (PARTITION BY source_key ORDER BY recency DESC) AS is_new
    FROM @captures
), numbered AS (
    SELECT *, sum(is_new::INT) OVER (PARTITION BY source_key ORDER BY recency DESC)::INT AS version_no FROM marked
)
SELECT source_key, version_no, arg_max(fetch_id, recency) AS first_fetch_id, min(fetched_at) AS valid_from,
       lead(min(fetched_at)) OVER (PARTITION BY source_key ORDER BY version_no) AS valid_to,
       count(*) AS n_fetches, sha256(any_value(html)) AS html_sha256
FROM numbered
GROUP BY source_key, version_no
