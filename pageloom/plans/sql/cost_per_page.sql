SELECT c.source_key, d.source_key IS NOT NULL AS has_document, d.page_metadata.content_type,
       count(*) AS n_calls, count(*) - count(cost) AS n_unpriced,
       coalesce(sum(cost) FILTER (task = 'extract_page'), 0) AS extraction_cost,
       coalesce(sum(cost) FILTER (task IS DISTINCT FROM 'extract_page'), 0) AS enrichment_cost
FROM @priced_calls c LEFT JOIN page_docs d ON c.source_key = d.source_key
WHERE c.source_key IS NOT NULL
GROUP BY ALL
