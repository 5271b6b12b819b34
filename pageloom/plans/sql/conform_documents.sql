SELECT source_key,
       (list_sum([(missing)::INT FOR missing IN [
            page_metadata.categories IS NULL, page_metadata.tags IS NULL, authors IS NULL,
            content_body.sections IS NULL, content_body.quotes IS NULL, ebook_structure.chapters IS NULL,
            calls_to_action IS NULL, related_content IS NULL, embedded_media IS NULL,
            compliance.third_party_services IS NULL]])
        + coalesce(len([s FOR s IN content_body.sections IF s IS NOT NULL AND s.key_points IS NULL]), 0)
        + coalesce(len([c FOR c IN ebook_structure.chapters IF c IS NOT NULL AND c.sections IS NULL]), 0)
       )::INT AS n_filled,
       coalesce(page_metadata.tags, []) AS tags,
       [field FOR field IN [
            CASE WHEN page_metadata.content_type NOT IN ('blog_post', 'ebook_toc', 'article', 'podcast', 'report')
                 THEN 'content_type' END,
            CASE WHEN NOT regexp_full_match(page_metadata.language, '[a-z]{2}') THEN 'language' END,
            CASE WHEN len([m FOR m IN embedded_media IF m.media_type NOT IN ('podcast', 'video', 'image')]) > 0
                 THEN 'media_type' END,
            CASE WHEN page_metadata.publish_date IS DISTINCT FROM try_cast(page_metadata.publish_date AS DATE)::VARCHAR
                 THEN 'publish_date' END
       ] IF field IS NOT NULL] AS violations
FROM page_docs
