SELECT coalesce(l.source_key, d.source_key) AS source_key, l.url AS listed_url,
       d.page_metadata.source_url AS document_url,
       CASE WHEN d.source_key IS NULL THEN 'not_extracted'
            WHEN l.source_key IS NULL THEN 'not_listed'
            WHEN document_url IS NULL THEN 'url_missing'
            WHEN listed_url = document_url THEN 'ok'
            ELSE 'url_differs' END AS finding,
       count(document_url) OVER (PARTITION BY document_url) AS docs_with_url
FROM @listed l FULL JOIN page_docs d ON l.source_key = d.source_key
