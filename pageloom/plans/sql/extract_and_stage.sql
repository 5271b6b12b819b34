SELECT source_key, requested_at AS extracted_at, endpoint AS model_endpoint,
       doc ->> '$.page_metadata.source_url' AS source_url,
       doc ->> '$.page_metadata.title' AS title,
       doc ->> '$.page_metadata.content_type' AS content_type,
       coalesce(json_array_length(doc, '$.content_body.sections'), 0)::INT AS n_sections
FROM @replies
WHERE status_code = 200 AND source_key IS NOT NULL AND doc IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY source_key ORDER BY requested_at DESC, request_id DESC) = 1
