-- Each document's section bodies as one text, and that text's words.
SELECT source_key, page_metadata.content_type,
       list_aggregate([s.body_text FOR s IN content_body.sections], 'string_agg', chr(10)) AS text,
       [@lowered_word FOR w IN regexp_extract_all(coalesce(text, ''), '[\pL\pN]+')] AS words
FROM page_docs
