WITH RECURSIVE links AS MATERIALIZED @links,
reached(url, hops, ebook_url) USING KEY (url) AS (
    SELECT url, 0, url FROM @nodes WHERE is_ebook
    UNION ALL
    SELECT src, hops + 1, min(ebook_url)
    FROM reached JOIN links ON dst = url
    WHERE src NOT IN (SELECT url FROM recurring.reached)
    GROUP BY src, hops
)
SELECT url, hops, ebook_url FROM @nodes LEFT JOIN reached USING (url)
