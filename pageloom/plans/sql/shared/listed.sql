-- The URL in force for each listed key.
SELECT source_key, url
FROM page_manifest
WHERE source_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY source_key ORDER BY entry_id DESC) = 1
