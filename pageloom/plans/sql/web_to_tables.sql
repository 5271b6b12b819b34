WITH last_calls AS (
    SELECT * FROM @replies
    QUALIFY row_number() OVER (PARTITION BY source_key ORDER BY requested_at DESC, request_id DESC) = 1
), outcomes AS (
    SELECT source_key, url, doc,
           CASE WHEN (w.status_code < 400 AND html IS NOT NULL) IS NOT TRUE THEN 'fetch_failed'
                WHEN (c.status_code = 200 AND reply IS NOT NULL) IS NOT TRUE THEN 'model_failed'
                WHEN doc IS NULL THEN 'bad_json'
                ELSE 'loaded' END AS outcome
    FROM @listed LEFT JOIN @recorded_web w USING (url) LEFT JOIN last_calls c USING (source_key)
), loaded AS (
    SELECT source_key, doc ->> '$.page_metadata.title' AS title,
           greatest(json_array_length(doc, '$.authors'), 1)::INT AS n_authors,
           greatest(json_array_length(doc, '$.content_body.sections'), 1)::INT AS n_sections,
           greatest(json_array_length(doc, '$.content_body.quotes'), 1)::INT AS n_quotes,
           CASE WHEN (doc ->> '$.page_metadata.content_type') = 'ebook_toc'
                THEN greatest(json_array_length(doc, '$.ebook_structure.chapters'), 1) ELSE 0 END::INT AS n_chapters,
           greatest(json_array_length(doc, '$.calls_to_action'), 1)::INT AS n_ctas
    FROM outcomes
    WHERE outcome = 'loaded'
)
SELECT source_key, url, outcome, loaded.* EXCLUDE (source_key)
FROM outcomes LEFT JOIN loaded USING (source_key)
