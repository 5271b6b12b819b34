-- The rows of the enclosing statement's `texts`, with the leading sentences of `text` within 100 words.
SELECT *,
       regexp_extract_all(coalesce(text, ''), '[^ \t\n\v\f\r]+') AS pieces,
       list_max(list_transform(pieces[1 : 100], lambda p, i: if(regexp_matches(p, '[.!?]$'), i, NULL))) AS sentence_end,
       if(len(pieces) <= 100, len(pieces), coalesce(sentence_end, 100)) AS n_kept,
       nullif(array_to_string(pieces[1 : n_kept], ' '), '') AS summary
FROM texts
