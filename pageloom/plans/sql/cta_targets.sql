SELECT page_metadata.title AS source_page, cta_text, cta_url, cta_context
FROM @cta_rows, page_docs
WHERE page_url = page_metadata.source_url
ORDER BY source_page NULLS FIRST
