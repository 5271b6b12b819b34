WITH pairs AS (
    SELECT *, list_distinct([s.heading FOR s IN coalesce(content_body.sections, [])]) AS old_headings,
           list_distinct(doc ->> '$.content_body.sections[*].heading') AS new_headings,
           len(list_distinct(old_headings || new_headings)) AS n_either
    FROM page_docs JOIN @current_writes USING (source_key)
)
SELECT _pipeline.model_endpoint AS old_endpoint, doc ->> '$._pipeline.model_endpoint' AS new_endpoint,
       count(*) AS n_pages,
       count(*) FILTER (page_metadata.title IS NOT DISTINCT FROM (doc ->> '$.page_metadata.title')) AS n_same_title,
       count(*) FILTER (page_metadata.content_type IS NOT DISTINCT FROM (doc ->> '$.page_metadata.content_type'))
           AS n_same_type,
       avg(CASE WHEN n_either = 0 THEN 1 ELSE (len(old_headings) + len(new_headings) - n_either) / n_either END)
           AS heading_overlap
FROM pairs
GROUP BY ALL
