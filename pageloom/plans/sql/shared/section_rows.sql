-- Every section of every document, or one row of nulls for a document without any.
SELECT d.source_key, d.page_metadata.source_url AS page_url, d.page_metadata.content_type, d.page_metadata.title,
       (s.position - 1)::INT AS section_order, s.item.heading, s.item.body_text, s.item.key_points
FROM page_docs d
LEFT JOIN unnest(d.content_body.sections) WITH ORDINALITY s(item, position) ON true
