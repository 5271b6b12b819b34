SELECT page_metadata.source_url AS page_url, ebook_structure.ebook_title,
       item.chapter_number, item.chapter_title, item.sections AS section_titles
FROM page_docs LEFT JOIN unnest(ebook_structure.chapters) c(item) ON true
WHERE page_metadata.content_type = 'ebook_toc'
