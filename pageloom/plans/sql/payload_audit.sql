SELECT coalesce(u.request_id, p.request_id) AS request_id,
       CASE WHEN p.request_id IS NULL THEN 'usage_only' WHEN u.request_id IS NULL THEN 'payload_only' ELSE 'both' END
           AS coverage,
       coalesce(u.requested_at, p.requested_at) AS requested_at, caller_id, caller_name,
       coalesce(u.endpoint, p.endpoint) AS endpoint, model_name,
       if(u.request_id IS NULL, p.status_code, u.status_code) AS status_code, prompt, reply
FROM @calls u FULL JOIN @payloads p ON u.request_id = p.request_id LEFT JOIN gateway_callers USING (caller_id)
