SELECT endpoint, date_trunc('minute', requested_at) AS minute_start,
       count(*) AS n_requests, sum(tokens)::BIGINT AS n_tokens,
       CASE WHEN n_requests > rpm_limit AND n_tokens > tpm_limit THEN 'both'
            WHEN n_requests > rpm_limit THEN 'requests'
            WHEN n_tokens > tpm_limit THEN 'tokens' END AS breach
FROM @calls JOIN gateway_endpoints USING (endpoint)
WHERE epoch_us(logged_at) - epoch_us(requested_at) <= 600000000
GROUP BY endpoint, minute_start, rpm_limit, tpm_limit
HAVING breach IS NOT NULL
