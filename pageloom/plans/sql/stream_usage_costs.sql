SELECT endpoint, date_trunc('hour', requested_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
       count(*) AS n_calls, count(*) - count(*) FILTER (status_code < 400) AS n_errors,
       count(*) - count(cost) AS n_unpriced, sum(tokens)::BIGINT AS n_tokens, coalesce(sum(cost), 0) AS cost
FROM @priced_calls
GROUP BY ALL
