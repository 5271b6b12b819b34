WITH calls AS MATERIALIZED @priced_calls
SELECT gap, endpoint, count(*) AS n_calls, sum(tokens)::BIGINT AS n_tokens, coalesce(sum(cost), 0) AS cost,
       max(requested_at) AS last_seen_at
FROM (SELECT *, 'anonymous_caller' AS gap FROM calls WHERE caller_id IS NULL
      UNION ALL
      SELECT *, 'unregistered_caller' FROM calls ANTI JOIN gateway_callers USING (caller_id) WHERE caller_id IS NOT NULL
      UNION ALL
      SELECT *, 'unregistered_endpoint' FROM calls ANTI JOIN gateway_endpoints USING (endpoint)
      UNION ALL
      SELECT *, 'unpriced_model' FROM calls WHERE cost IS NULL AND model_name IS NOT NULL)
GROUP BY ALL
