SELECT source_key, (position - 1)::INT AS section_order, doc ->> '$.page_metadata.source_url' AS page_url,
       item ->> 'heading' AS heading, item ->> 'body_text' AS body_text
FROM @current_writes w
LEFT JOIN unnest(json_extract(w.doc, '$.content_body.sections[*]')) WITH ORDINALITY s(item, position) ON true
UNION ALL
SELECT source_key, section_order, page_url, heading, body_text
FROM @section_rows ANTI JOIN @current_writes USING (source_key)
