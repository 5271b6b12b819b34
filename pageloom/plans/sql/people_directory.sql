WITH appearances AS (
    SELECT item.name, source_key AS written_key, item.organization FROM page_docs, unnest(authors) a(item)
    UNION ALL BY NAME
    SELECT item.speaker AS name, source_key AS quoted_key, item.text FROM page_docs, unnest(content_body.quotes) q(item)
), named AS (
    SELECT *, trim(regexp_replace(lower(name), '[\s\v]+', ' ', 'g'), ' ') AS person FROM appearances
)
SELECT person, count(DISTINCT written_key) AS n_pages_written, count(DISTINCT quoted_key) AS n_pages_quoted,
       count(DISTINCT text) AS n_quotes, first(organization ORDER BY n_uses DESC, organization) AS organization
FROM (SELECT *, count(organization) OVER (PARTITION BY person, organization) AS n_uses FROM named)
WHERE person <> ''
GROUP BY person
