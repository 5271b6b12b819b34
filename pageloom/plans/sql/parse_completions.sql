SELECT request_id, fenced, json_text,
       CASE WHEN doc IS NOT NULL THEN 'ok' WHEN json_valid(json_text) THEN 'not_object' ELSE 'invalid' END AS verdict,
       doc ->> '$.page_metadata.title' AS title
FROM @replies
WHERE reply IS NOT NULL
