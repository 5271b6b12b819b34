SELECT nullif(regexp_extract(lower(page_metadata.source_url), '^(https?:)?//([^/?#]*@)?([^/?#:]*)', 3), '') AS host,
       count(*) AS n_pages,
       count(*) - count(nullif(trim(compliance.privacy_policy_url, ' '), '')) AS n_without_privacy,
       count(*) FILTER (compliance.cookie_consent_required) AS n_with_consent,
       count(*) FILTER (len(used) > 0 AND compliance.cookie_consent_required IS NOT TRUE) AS n_exposed,
       list_sort(list_distinct(flatten(list(used)))) AS services
FROM (SELECT *, [lower(trim(s, ' ')) FOR s IN compliance.third_party_services IF trim(s, ' ') <> ''] AS used
      FROM page_docs)
GROUP BY host
