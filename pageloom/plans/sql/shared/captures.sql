-- The fetches that brought a page, numbered per key from the latest.
SELECT *, row_number() OVER (PARTITION BY source_key ORDER BY fetched_at DESC, fetch_id DESC) AS recency
FROM page_fetches
WHERE status_code < 400 AND html IS NOT NULL
