-- Staged writes with their JSON object, null if corrupt, numbered per key from the latest.
SELECT *,
       CASE WHEN json_type(try_cast(file_text AS JSON)) = 'OBJECT' THEN file_text::JSON END AS doc,
       row_number() OVER (PARTITION BY source_key ORDER BY written_at DESC, write_id DESC) AS recency
FROM staged_files
