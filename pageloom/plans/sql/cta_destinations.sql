WITH links AS (
    SELECT source_key, item.cta_text, trim(item.cta_url, ' ') AS link,
           nullif(regexp_extract(lower(link), '^(https?:)?//([^/?#]*@)?([^/?#:]*)', 3), '') AS link_host,
           nullif(regexp_extract(lower(page_metadata.source_url), '^(https?:)?//([^/?#]*@)?([^/?#:]*)', 3), '')
               AS page_host,
           CASE WHEN link IS NULL OR link = '' THEN 'none'
                WHEN link_host IS NOT NULL THEN if(link_host = page_host, 'internal', 'external')
                ELSE if(regexp_matches(link, '^[A-Za-z]+:'), 'other', 'internal') END AS target_kind,
           CASE WHEN target_kind IN ('internal', 'external') THEN coalesce(link_host, page_host) END AS target_host
    FROM page_docs, unnest(calls_to_action) c(item)
    WHERE item IS NOT NULL
)
SELECT target_kind, target_host, count(*) AS n_ctas, count(DISTINCT source_key) AS n_pages,
       first(cta_text ORDER BY n_uses DESC, cta_text) AS top_text
FROM (SELECT *, count(cta_text) OVER (PARTITION BY target_kind, target_host, cta_text) AS n_uses FROM links)
GROUP BY ALL
