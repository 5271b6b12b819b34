SELECT page_metadata.source_url AS page_url, item.text AS quote_text, item.speaker, item.speaker_title
FROM page_docs LEFT JOIN unnest(content_body.quotes) q(item) ON true
