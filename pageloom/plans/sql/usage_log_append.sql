SELECT call_date, task, origin, count(*) AS n_calls,
       coalesce(sum(input_tokens), 0)::BIGINT AS input_tokens, coalesce(sum(output_tokens), 0)::BIGINT AS output_tokens
FROM (SELECT call_date, task, 'usage' AS origin, input_tokens, output_tokens FROM @calls
      UNION ALL
      SELECT (requested_at AT TIME ZONE 'UTC')::DATE, task, 'payload',
             (response ->> '$.usage.prompt_tokens')::BIGINT, (response ->> '$.usage.completion_tokens')::BIGINT
      FROM @payloads ANTI JOIN gateway_usage USING (request_id))
GROUP BY ALL
