SELECT fetch_id, source_key, url, length(html) AS n_chars, strlen(html) AS n_bytes, sha256(html) AS html_sha256
FROM @captures
