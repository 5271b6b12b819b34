SELECT page_url, content_type, section_order, heading, body_text, key_points
FROM @section_rows
