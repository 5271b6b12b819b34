SELECT coalesce(list_intersect([lower(trim(item.media_type, ' '))], ['podcast', 'video', 'image'])[1], 'other')
           AS media_type,
       nullif(lower(trim(item.platform, ' ')), '') AS platform,
       count(*) AS n_embeds, count(DISTINCT source_key) AS n_pages, count(DISTINCT item.embed_url) AS n_urls
FROM page_docs, unnest(embedded_media) m(item)
WHERE item IS NOT NULL
GROUP BY ALL
