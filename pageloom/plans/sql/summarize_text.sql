WITH texts AS (SELECT doc_id, text FROM documents)
SELECT doc_id, summary, len(pieces)::INT AS n_words, n_kept::INT AS n_summary_words
FROM @summarized_texts
