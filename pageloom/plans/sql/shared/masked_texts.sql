-- The rows of the enclosing statement's `texts`, with personal data in `text` counted and masked.
SELECT *,
       string_split_regex(text, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}') AS a,
       string_split_regex(array_to_string(a, '[EMAIL]'), '\b(?:\d{4}[ -]?){3}\d{4}\b') AS b,
       string_split_regex(array_to_string(b, '[CARD]'), '(?:\+\d{1,2} )?(?:\(\d{3}\) |\b\d{3}-)\d{3}-\d{4}\b') AS c,
       string_split_regex(array_to_string(c, '[PHONE]'), '\b(?:\d{1,3}\.){3}\d{1,3}\b') AS d,
       array_to_string(d, '[IP]') AS masked,
       (len(a) - 1)::INT AS n_email, (len(b) - 1)::INT AS n_card,
       (len(c) - 1)::INT AS n_phone, (len(d) - 1)::INT AS n_ip
FROM texts
