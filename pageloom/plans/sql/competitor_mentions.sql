SELECT source_key, label AS competitor, title AS page_title, count(*)::INT AS n_mentions,
       min(section_order) AS first_section, first(heading ORDER BY section_order) AS first_heading
FROM @section_matches
WHERE list_name = 'competitor'
GROUP BY ALL
