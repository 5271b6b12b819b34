SELECT source_key,
       CASE WHEN source_key IN (SELECT source_key FROM page_docs) THEN 'replaced' ELSE 'inserted' END AS action,
       doc ->> '$.page_metadata.source_url' AS source_url,
       doc ->> '$.page_metadata.title' AS title,
       doc ->> '$._pipeline.extraction_timestamp' AS extraction_timestamp,
       doc ->> '$._pipeline.model_endpoint' AS model_endpoint,
       coalesce(json_array_length(doc, '$.content_body.sections'), 0)::INT AS n_sections
FROM @current_writes
UNION ALL
SELECT source_key, 'kept', page_metadata.source_url, page_metadata.title,
       _pipeline.extraction_timestamp, _pipeline.model_endpoint, coalesce(len(content_body.sections), 0)::INT
FROM page_docs ANTI JOIN @current_writes USING (source_key)
