-- One row per occurrence of a term in a section's body.
SELECT source_key, title, section_order, heading, list_name, label
FROM (SELECT *, [@lowered_word FOR w IN regexp_extract_all(body_text, '[\pL\pN]+')] AS words FROM @section_rows) s,
     unnest(s.words) WITH ORDINALITY w(word, position), @terms t
WHERE word = term_words[1] AND words[position : position + len(term_words) - 1] = term_words
