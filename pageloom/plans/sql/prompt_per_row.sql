SELECT source_key, 'State the value for a technology buyer: ' || content_body.headline AS prompt,
       CASE WHEN sha256(prompt) NOT LIKE '0%' THEN 'enrich-main:' || sha256(prompt) END AS answer
FROM page_docs
