-- Every call to action of every document, or one row of nulls for a document without any.
SELECT d.page_metadata.source_url AS page_url, c.item.cta_text, c.item.cta_url, c.item.cta_context
FROM page_docs d
LEFT JOIN unnest(d.calls_to_action) c(item) ON true
