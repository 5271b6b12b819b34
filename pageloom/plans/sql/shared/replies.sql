-- Extraction calls with the reply's text inside any code fence, and that text as a JSON object.
SELECT *,
       starts_with(reply, '```') AS fenced,
       CASE WHEN fenced THEN regexp_replace(regexp_replace(reply, '^[^\n]*\n?', ''), '(?s)^(.*)```.*$', '\1')
            ELSE reply END AS json_text,
       CASE WHEN json_type(try_cast(json_text AS JSON)) = 'OBJECT' THEN json_text::JSON END AS doc
FROM @payloads
WHERE task = 'extract_page'
