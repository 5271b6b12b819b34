-- The distinct page URLs.
SELECT page_metadata.source_url AS url, coalesce(bool_or(page_metadata.content_type = 'ebook_toc'), false) AS is_ebook
FROM page_docs
WHERE url IS NOT NULL
GROUP BY url
