SELECT source_key, write_id, written_at,
       doc ->> '$.page_metadata.source_url' AS url,
       doc ->> '$.page_metadata.title' AS title,
       doc ->> '$.page_metadata.content_type' AS content_type,
       greatest(json_array_length(doc, '$.content_body.sections'), 1)::INT AS n_section_rows
FROM @current_writes
