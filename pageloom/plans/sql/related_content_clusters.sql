WITH RECURSIVE ties AS MATERIALIZED (
    SELECT unnest([src, dst]) AS one, unnest([dst, src]) AS other FROM @links WHERE is_related
), connected AS (
    SELECT url, url AS origin FROM @nodes
    UNION
    SELECT other, origin FROM connected JOIN ties ON one = url WHERE origin < other
)
SELECT url, min(origin) AS cluster_url, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM connected
GROUP BY url
