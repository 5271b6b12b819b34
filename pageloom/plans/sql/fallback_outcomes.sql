SELECT route, count(*) AS n_traces, count(*) FILTER (last_status = 200) AS n_answered,
       count(*) FILTER (last_status IS DISTINCT FROM 200) AS n_failed,
       coalesce(sum(list_sum(latencies[:-2])), 0)::BIGINT AS lost_ms
FROM (SELECT string_agg(endpoint, '>' ORDER BY attempt, request_id) AS route,
             last(status_code ORDER BY attempt, request_id) AS last_status,
             list(latency_ms ORDER BY attempt, request_id) AS latencies
      FROM @calls
      GROUP BY trace_id)
GROUP BY route
