SELECT request_id,
       CASE WHEN response_body IS NULL THEN 'missing'
            WHEN response IS NULL THEN 'not_json'
            WHEN json_type(response, '$.error') <> 'NULL' THEN 'error'
            WHEN json_array_length(response, '$.choices') > 0 THEN 'ok'
            ELSE 'no_choice' END AS body_state,
       CASE WHEN body_state = 'ok' THEN reply END AS reply,
       CASE WHEN body_state = 'ok' THEN response ->> '$.choices[0].finish_reason' END AS finish_reason,
       (response ->> '$.usage.prompt_tokens')::BIGINT AS prompt_tokens,
       (response ->> '$.usage.completion_tokens')::BIGINT AS completion_tokens,
       response ->> '$.error.code' AS error_code
FROM @payloads
