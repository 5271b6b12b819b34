SELECT page_metadata.source_url AS page_url, item.name AS author_name, item.title AS author_title,
       item.organization, item.bio
FROM page_docs LEFT JOIN unnest(authors) a(item) ON true
