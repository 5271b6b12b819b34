-- The latest valid write of each key.
SELECT *
FROM @writes
WHERE doc IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY source_key ORDER BY recency) = 1
