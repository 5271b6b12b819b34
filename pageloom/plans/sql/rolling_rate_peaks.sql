SELECT endpoint, call_date, count(*) AS n_calls, max(n_requests) AS peak_requests, max(n_tokens)::BIGINT AS peak_tokens,
       count(*) FILTER (n_requests > rpm_limit OR n_tokens > tpm_limit) AS n_over_limit
FROM (SELECT endpoint, call_date, count(*) OVER last_minute AS n_requests, sum(tokens) OVER last_minute AS n_tokens
      FROM @calls
      WINDOW last_minute AS (PARTITION BY endpoint ORDER BY epoch_us(requested_at) RANGE 59999999 PRECEDING))
LEFT JOIN gateway_endpoints USING (endpoint)
GROUP BY ALL
