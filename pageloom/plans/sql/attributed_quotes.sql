SELECT item.speaker, item.speaker_title, item.text AS quote_text
FROM page_docs, unnest(content_body.quotes) q(item)
WHERE item.speaker IS NOT NULL
