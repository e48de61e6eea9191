-- DuckDB: how often each fixed rule finds a secret. No job runs this; the tests compare with it.
SELECT doc_id,
       len(list_filter(
           regexp_extract_all(
               body, '(?i)(password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([A-Za-z0-9+/_.=-]+)', 2),
           lambda secret: length(secret) >= 12)) AS n_assign,
       len(regexp_extract_all(body, 'AKIA[A-Z0-9]{14,}')) AS n_access,
       len(regexp_extract_all(body, '[0-9a-f]{16,}')) AS n_hex
FROM (SELECT doc_id, coalesce(text, '') AS body FROM documents)
