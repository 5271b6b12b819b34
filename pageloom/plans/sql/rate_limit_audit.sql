WITH calls AS (
    SELECT *, date_trunc('minute', requested_at) AS minute_start,
           count(caller_id) OVER (PARTITION BY endpoint, minute_start, caller_id) AS n_by_caller
    FROM @calls
)
SELECT endpoint, minute_start, count(*) AS n_requests, sum(tokens)::BIGINT AS n_tokens,
       (n_requests > rpm_limit) IS TRUE AS over_rpm, (n_tokens > tpm_limit) IS TRUE AS over_tpm,
       first(caller_id ORDER BY n_by_caller DESC, caller_id) AS top_caller_id
FROM calls JOIN gateway_endpoints USING (endpoint)
GROUP BY endpoint, minute_start, rpm_limit, tpm_limit
HAVING over_rpm OR over_tpm
