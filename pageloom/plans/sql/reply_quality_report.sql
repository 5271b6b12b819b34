SELECT endpoint, response ->> 'model' AS model_name, count(*) AS n_calls, count(doc) AS n_usable,
       count(*) FILTER (response IS NULL) AS n_unreadable,
       count(response) FILTER (reply IS NULL OR reply = '') AS n_blank,
       count(*) FILTER (doc IS NULL AND reply <> '' AND (response ->> '$.choices[0].finish_reason') = 'length')
           AS n_cut_off,
       n_calls - n_usable - n_unreadable - n_blank - n_cut_off AS n_malformed,
       coalesce(sum(list_sum((response ->> ['$.usage.prompt_tokens', '$.usage.completion_tokens'])::BIGINT[]))
                    FILTER (doc IS NULL), 0)::BIGINT AS wasted_tokens
FROM @replies
WHERE status_code = 200
GROUP BY endpoint, model_name
