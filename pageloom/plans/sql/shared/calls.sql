-- Each call of the usage log once.
SELECT DISTINCT *,
       coalesce(input_tokens, 0) + coalesce(output_tokens, 0) AS tokens,
       (requested_at AT TIME ZONE 'UTC')::DATE AS call_date
FROM gateway_usage
