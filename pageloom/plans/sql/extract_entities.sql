SELECT *, to_json({person: people, organization: organizations, product: products, technology: technologies})::VARCHAR
              AS entities_json
FROM (SELECT source_key,
             list_sort(list_distinct(list(if(label = 'person', phrase, NULL)))) AS people,
             list_sort(list_distinct(list(if(label = 'organization', phrase, NULL)))) AS organizations,
             list_sort(list_distinct(list(if(label = 'product', phrase, NULL)))) AS products,
             list_sort(list_distinct(list(if(label = 'technology', phrase, NULL)))) AS technologies
      FROM page_docs LEFT JOIN (SELECT * FROM @page_matches WHERE list_name = 'entity') USING (source_key)
      GROUP BY source_key)
