WITH texts AS @page_texts,
matches AS (SELECT *, count(*) OVER (PARTITION BY source_key, list_name, label) AS n FROM @page_matches),
pages AS (
    SELECT source_key, summary,
           first(label ORDER BY n DESC, label) FILTER (list_name = 'topic') AS topic,
           list_sort(list_distinct(list(if(list_name = 'entity', {label: label, phrase: phrase}, NULL)))) AS found
    FROM @summarized_texts LEFT JOIN matches USING (source_key)
    GROUP BY source_key, summary
)
SELECT source_key, page_metadata.title, page_metadata.content_type, topic, summary,
       to_json(map_from_entries([(wanted, [e.phrase FOR e IN found IF e.label = wanted])
                                 FOR wanted IN ['person', 'organization', 'product', 'technology']]))::VARCHAR
           AS entities_json
FROM pages JOIN page_docs USING (source_key)
