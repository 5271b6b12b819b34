WITH enriched AS @enrich_pages,
mentions AS (
    SELECT source_key, topic, 'all' AS kind, NULL AS name FROM enriched
    UNION
    SELECT source_key, topic, split_part(e, ':', 1), e[strpos(e, ':') + 1:] FROM enriched, unnest(entities) t(e)
    UNION
    SELECT source_key, topic, 'competitor', c FROM enriched, unnest(competitors) t(c)
), counts AS (SELECT topic, kind, name, count(*) AS n_pages FROM mentions GROUP BY ALL)
SELECT *,
       n_pages / max(n_pages) OVER (PARTITION BY topic) AS topic_share,
       n_pages / sum(n_pages) OVER (PARTITION BY kind, name) AS name_share,
       rank() OVER (PARTITION BY topic, kind ORDER BY n_pages DESC)::INT AS kind_rank
FROM counts
