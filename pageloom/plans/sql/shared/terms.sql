-- The distinct terms of each label as lists of words.
SELECT DISTINCT list_name, term_label AS label,
       [@lowered_word FOR w IN regexp_extract_all(term, '[\pL\pN]+')] AS term_words,
       array_to_string(term_words, ' ') AS phrase
FROM watch_terms
WHERE regexp_matches(term, '[\pL\pN]')
