SELECT p.page_metadata.content_type, p.page_metadata.title AS page_title, heading AS section_topic, key_points
FROM @section_rows s, page_docs p
WHERE s.page_url = p.page_metadata.source_url AND heading IS NOT NULL
ORDER BY 1 NULLS FIRST, section_order
