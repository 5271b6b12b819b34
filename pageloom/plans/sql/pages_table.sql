SELECT source_key, try_cast(_pipeline.extraction_timestamp AS TIMESTAMP) AT TIME ZONE 'UTC' AS extracted_at,
       _pipeline.model_endpoint, page_metadata.source_url AS url, page_metadata.title, page_metadata.content_type,
       page_metadata.language,
       try_strptime(regexp_extract(trim(page_metadata.publish_date), '^(\d{4}(-\d+){0,2})([T ]\d.*)?$', 1),
                    ['%Y-%m-%d', '%Y-%m', '%Y'])::DATE AS publish_date,
       page_metadata.read_time, page_metadata.categories, page_metadata.tags,
       content_body.headline, content_body.subheadline
FROM page_docs
