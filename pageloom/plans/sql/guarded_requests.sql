WITH texts AS @page_texts,
blocked AS (SELECT source_key, min(label) AS reason FROM @page_matches WHERE list_name = 'blocked' GROUP BY ALL)
SELECT source_key,
       CASE WHEN len(words) = 0 THEN 'empty'
            WHEN reason IS NOT NULL THEN 'blocked'
            WHEN masked <> text THEN 'masked'
            ELSE 'clean' END AS decision,
       reason,
       CASE WHEN decision IN ('masked', 'clean') THEN masked END AS outgoing_text
FROM @masked_texts LEFT JOIN blocked USING (source_key)
