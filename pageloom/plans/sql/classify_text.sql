WITH scores AS (
    SELECT source_key, section_order, label, count(*) AS n,
           list_position(['security', 'agents', 'finance', 'adoption'], label) AS precedence
    FROM @section_matches
    WHERE list_name = 'topic' AND precedence IS NOT NULL
    GROUP BY ALL
)
SELECT source_key, section_order, label, coalesce(n, 0)::INT AS n_matches
FROM @section_rows LEFT JOIN scores USING (source_key, section_order)
WHERE section_order IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY source_key, section_order ORDER BY n DESC, precedence) = 1
