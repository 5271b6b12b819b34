SELECT source_key, url,
       CASE WHEN NOT coalesce(regexp_full_match(url, '(?i)https?://[^\s\v\pZ]+'), false) THEN 'bad_url'
            WHEN w.status_code IS NULL THEN 'no_response'
            WHEN w.status_code >= 400 THEN 'http_error'
            ELSE 'fetched' END AS outcome,
       CASE WHEN outcome <> 'bad_url' THEN w.status_code END AS status_code,
       CASE WHEN outcome = 'fetched' THEN length(html) END AS n_chars,
       CASE WHEN outcome = 'fetched' THEN sha256(html) END AS html_sha256
FROM @listed LEFT JOIN @recorded_web w USING (url)
