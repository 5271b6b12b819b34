WITH docs AS (
    SELECT doc, doc ->> '$.page_metadata.source_url' AS url FROM @writes WHERE recency = 1
), arrays(table_name, path) AS (
    VALUES ('extracted_authors', '$.authors'),
           ('extracted_sections', '$.content_body.sections'),
           ('extracted_quotes', '$.content_body.quotes'),
           ('extracted_ebook_chapters', '$.ebook_structure.chapters'),
           ('extracted_ctas', '$.calls_to_action')
)
SELECT 'extracted_pages' AS table_name, count(doc) AS n_rows, count(DISTINCT url) AS n_urls FROM docs
UNION ALL
SELECT table_name, coalesce(sum(greatest(json_array_length(doc, path), 1)) FILTER (doc IS NOT NULL), 0)::BIGINT,
       count(DISTINCT url)
FROM arrays
LEFT JOIN docs ON table_name <> 'extracted_ebook_chapters' OR (doc ->> '$.page_metadata.content_type') = 'ebook_toc'
GROUP BY table_name
UNION ALL
SELECT 'quarantine', count(*) - count(doc), 0 FROM docs
