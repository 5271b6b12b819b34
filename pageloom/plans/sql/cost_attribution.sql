SELECT *, cost::DOUBLE / nullif(sum(cost) OVER (PARTITION BY month_start), 0) AS month_share
FROM (SELECT date_trunc('month', call_date)::DATE AS month_start, caller_id, caller_name, caller_kind, team,
             count(*) AS n_calls, count(*) - count(cost) AS n_unpriced, coalesce(sum(cost), 0) AS cost
      FROM @priced_calls LEFT JOIN gateway_callers USING (caller_id)
      GROUP BY ALL)
