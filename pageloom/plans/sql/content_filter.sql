WITH messages AS (
    SELECT request_id, [@lowered_word FOR w IN regexp_extract_all(content, '[\pL\pN]+')] AS words
    FROM @payloads p, unnest(p.request ->> '$.messages[*].content') m(content)
), matches AS (
    SELECT request_id, label
    FROM messages, unnest(words) WITH ORDINALITY w(word, position), @terms t
    WHERE list_name = 'blocked' AND word = term_words[1]
      AND words[position : position + len(term_words) - 1] = term_words
)
SELECT request_id,
       if(count(request) = 0, 'unreadable', if(count(label) > 0, 'blocked', 'allowed')) AS verdict,
       list_sort(list_distinct(list(label))) AS reasons, count(label)::INT AS n_matches
FROM @payloads LEFT JOIN matches USING (request_id)
GROUP BY request_id
