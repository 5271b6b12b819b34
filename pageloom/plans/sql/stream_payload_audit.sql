SELECT request_id, caller_id, u.endpoint, model_name, u.status_code, greatest(u.logged_at, p.logged_at) AS complete_at,
       length(request_body) AS request_chars, length(response_body) AS response_chars
FROM @calls u JOIN @payloads p USING (request_id)
