SELECT label AS entity_type, phrase AS entity, count(DISTINCT source_key) AS n_pages, count(*) AS n_mentions,
       rank() OVER (PARTITION BY label ORDER BY count(DISTINCT source_key) DESC)::INT AS type_rank
FROM @page_matches
WHERE list_name = 'entity'
GROUP BY label, phrase
