WITH texts AS @page_texts,
matches AS (SELECT *, count(*) OVER (PARTITION BY source_key, list_name, label) AS n FROM @page_matches)
SELECT source_key,
       first(label ORDER BY n DESC, label) FILTER (list_name = 'topic') AS topic,
       summary,
       list_sort(list_distinct(list(if(list_name = 'entity', label || ':' || phrase, NULL)))) AS entities,
       list_sort(list_distinct(list(if(list_name = 'competitor', label, NULL)))) AS competitors
FROM @summarized_texts LEFT JOIN matches USING (source_key)
GROUP BY source_key, summary
