SELECT (SELECT count(DISTINCT source_key) FROM page_manifest) AS n_listed,
       (SELECT count(DISTINCT source_key) FROM @captures) AS n_fetched,
       (SELECT coalesce(sum(length(html)), 0)::BIGINT FROM @captures WHERE recency = 1) AS n_chars,
       (SELECT count(DISTINCT source_key) FROM gateway_payloads WHERE task = 'extract_page' AND status_code = 200)
           AS n_answered,
       count(*) AS n_staged,
       count(doc) AS n_loaded,
       count(*) FILTER ((doc ->> '$.page_metadata.content_type') = 'ebook_toc') AS n_ebooks
FROM @writes
WHERE recency = 1
