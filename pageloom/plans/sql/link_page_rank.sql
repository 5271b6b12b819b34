WITH RECURSIVE links AS MATERIALIZED @links,
degrees AS MATERIALIZED (
    SELECT url, count(*) OVER () AS n,
           (SELECT count(*) FROM links WHERE dst = url) AS n_in,
           (SELECT count(*) FROM links WHERE src = url) AS n_out
    FROM @nodes
), scores AS (
    SELECT *, 1 / n AS score, 0 AS iteration FROM degrees
    UNION ALL
    SELECT s.url, s.n, s.n_in, s.n_out,
           0.15 / s.n + 0.85 * (coalesce(inflow, 0) + sum(if(s.n_out = 0, s.score, 0)) OVER () / s.n), s.iteration + 1
    FROM scores s
    LEFT JOIN (SELECT dst, sum(score / n_out) AS inflow FROM scores JOIN links ON src = url GROUP BY dst) ON dst = s.url
    WHERE s.iteration < 20
)
SELECT url, n_in, n_out, score FROM scores WHERE iteration = 20
