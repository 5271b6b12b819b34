-- The latest answer for each URL.
SELECT url, status_code, html
FROM page_fetches
QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1
