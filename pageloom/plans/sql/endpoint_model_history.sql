WITH marked AS (
    SELECT *, model_name IS DISTINCT FROM lag(model_name) OVER in_order AS is_new,
           row_number() OVER in_order AS position
    FROM @calls
    WHERE status_code = 200 AND model_name IS NOT NULL
    WINDOW in_order AS (PARTITION BY endpoint ORDER BY requested_at, request_id)
)
SELECT endpoint, period_no, model_name, min(requested_at) AS served_from,
       lead(min(requested_at)) OVER (PARTITION BY endpoint ORDER BY period_no) AS replaced_at, count(*) AS n_calls
FROM (SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY endpoint ORDER BY position) AS period_no FROM marked)
GROUP BY endpoint, period_no, model_name
