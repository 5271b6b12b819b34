WITH texts AS (SELECT request_id, unnest(['prompt', 'reply']) AS side, unnest([prompt, reply]) AS text FROM @payloads)
SELECT request_id, side, n_email, n_card, n_phone, n_ip, masked <> text AS has_pii
FROM @masked_texts
WHERE text IS NOT NULL
