WITH calls AS (
    SELECT *, count(*) FILTER (status_code = 200) OVER in_order AS answered_so_far,
           lead(requested_at) OVER in_order AS next_at
    FROM @calls
    WHERE status_code = 200 OR status_code >= 500
    WINDOW in_order AS (PARTITION BY endpoint ORDER BY requested_at, request_id)
)
SELECT endpoint, first(request_id ORDER BY requested_at, request_id) AS first_request_id,
       min(requested_at) AS started_at, max(requested_at) AS last_failure_at,
       last(next_at ORDER BY requested_at, request_id) AS recovered_at,
       count(*) AS n_failures, count(DISTINCT caller_id) AS n_callers
FROM calls
WHERE status_code >= 500
GROUP BY endpoint, answered_so_far
HAVING n_failures >= 3
