SELECT caller_id, model_name, count(*) AS n_calls, count(*) - count(*) FILTER (status_code < 400) AS n_errors,
       coalesce(sum(input_tokens), 0)::BIGINT AS input_tokens, coalesce(sum(output_tokens), 0)::BIGINT AS output_tokens,
       avg(latency_ms) AS mean_latency_ms,
       list(latency_ms ORDER BY latency_ms NULLS LAST)[(count(latency_ms) * 50 + 99) // 100] AS p50_latency_ms,
       list(latency_ms ORDER BY latency_ms NULLS LAST)[(count(latency_ms) * 95 + 99) // 100] AS p95_latency_ms
FROM @calls
GROUP BY caller_id, model_name
