WITH scores AS (
    SELECT source_key, label AS topic, count(*) AS n FROM @page_matches WHERE list_name = 'topic' GROUP BY ALL
), topics AS (
    SELECT source_key, page_metadata.content_type, topic, n
    FROM page_docs LEFT JOIN scores USING (source_key)
    QUALIFY row_number() OVER (PARTITION BY source_key ORDER BY n DESC, topic) = 1
)
SELECT content_type, topic, count(*) AS n_pages, count(*) / sum(count(*)) OVER (PARTITION BY content_type) AS share,
       first(source_key ORDER BY n DESC, source_key) AS example_key
FROM topics
GROUP BY content_type, topic
