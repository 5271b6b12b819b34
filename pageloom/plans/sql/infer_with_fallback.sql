WITH RECURSIVE attempts AS (
    SELECT DISTINCT request_id, endpoint, [endpoint] AS tried FROM gateway_payloads
    UNION ALL
    SELECT request_id, fallback_endpoint, list_append(tried, fallback_endpoint)
    FROM attempts JOIN gateway_endpoints USING (endpoint)
    WHERE sha256(endpoint || ':' || request_id) < '4' AND NOT list_contains(tried, fallback_endpoint)
)
SELECT request_id, tried, len(tried)::INT AS n_attempts,
       CASE WHEN sha256(endpoint || ':' || request_id) >= '4' THEN endpoint END AS answered_by
FROM attempts
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY len(tried) DESC) = 1
