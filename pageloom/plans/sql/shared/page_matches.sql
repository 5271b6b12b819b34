-- One row per occurrence of a term in a page's text.
SELECT source_key, list_name, label, phrase
FROM @page_texts p, unnest(p.words) WITH ORDINALITY w(word, position), @terms t
WHERE word = term_words[1] AND words[position : position + len(term_words) - 1] = term_words
