WITH texts AS (
    SELECT request_id, endpoint, requested_at, array_to_string(request ->> '$.messages[*].content', chr(10)) AS text
    FROM @payloads
)
SELECT caller_id, caller_name, team, t.endpoint, count(*) AS n_prompts,
       sum(n_email)::BIGINT AS n_email, sum(n_card)::BIGINT AS n_card,
       sum(n_phone)::BIGINT AS n_phone, sum(n_ip)::BIGINT AS n_ip, max(t.requested_at) AS last_sent_at
FROM @masked_texts t LEFT JOIN @calls USING (request_id) LEFT JOIN gateway_callers USING (caller_id)
WHERE masked <> text
GROUP BY ALL
