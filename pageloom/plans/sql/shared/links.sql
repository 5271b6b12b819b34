-- The distinct links between different pages.
SELECT src, dst, bool_or(is_related) AS is_related
FROM (SELECT page_metadata.source_url AS src, unnest(related_content).url AS dst, true AS is_related FROM page_docs
      UNION ALL
      SELECT page_metadata.source_url, unnest(calls_to_action).cta_url, false FROM page_docs)
WHERE src <> dst AND dst IN (SELECT url FROM @nodes)
GROUP BY src, dst
