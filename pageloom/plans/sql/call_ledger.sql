SELECT request_id, requested_at, caller_id, caller_name, endpoint, model_name, task, status_code,
       input_tokens, output_tokens, latency_ms, cost
FROM @priced_calls LEFT JOIN gateway_callers USING (caller_id)
