WITH sides AS (
    SELECT request_id, unnest(['request', 'response']) AS side,
           unnest([json_extract(request, '$.messages[*]'), json_extract(response, '$.choices[*].message')]) AS messages
    FROM @payloads
), texts AS (
    SELECT request_id, side, (position - 1)::INT AS message_order, item ->> 'role' AS role, item ->> 'content' AS text
    FROM sides, unnest(messages) WITH ORDINALITY m(item, position)
)
SELECT request_id, side, message_order, role, masked AS redacted,
       coalesce(n_email + n_card + n_phone + n_ip, 0) AS n_masked
FROM @masked_texts
