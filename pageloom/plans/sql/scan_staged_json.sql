SELECT write_id, source_key, doc IS NULL AS is_corrupt,
       doc ->> '$.page_metadata.source_url' AS source_url,
       doc ->> '$.page_metadata.title' AS title,
       doc ->> '$.page_metadata.read_time' AS read_time,
       CASE WHEN json_type(doc, '$.page_metadata.tags') = 'ARRAY' THEN doc ->> '$.page_metadata.tags[*]' END AS tags,
       CASE WHEN json_type(doc, '$.authors') = 'ARRAY'
            THEN [a ->> 'name' FOR a IN json_extract(doc, '$.authors[*]')] END AS author_names,
       CASE WHEN json_type(doc, '$.ebook_structure.chapters') = 'ARRAY'
            THEN [CASE WHEN json_type(c, 'chapter_number') LIKE '%BIGINT' THEN (c ->> 'chapter_number')::INT END
                  FOR c IN json_extract(doc, '$.ebook_structure.chapters[*]')] END AS chapter_numbers,
       CASE WHEN json_type(doc, '$.compliance.cookie_consent_required') = 'BOOLEAN'
            THEN (doc ->> '$.compliance.cookie_consent_required')::BOOLEAN END AS cookie_consent_required,
       doc ->> '$._pipeline.model_endpoint' AS model_endpoint
FROM @writes
