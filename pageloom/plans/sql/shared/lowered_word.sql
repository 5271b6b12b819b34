-- The word `w` under Unicode's full lower-case mapping, whose two special cases DuckDB's lower() lacks.
lower(regexp_replace(replace(w, 'İ', 'i' || chr(775)), '(\pL)Σ$', '\1ς'))
