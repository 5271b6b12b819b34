SELECT page_url, cta_text, cta_url, cta_context
FROM @cta_rows
