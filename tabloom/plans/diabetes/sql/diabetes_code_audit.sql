SELECT column_name, code, count(*) AS row_count
FROM (UNPIVOT {{unique_encounters}} ON diag_1, diag_2, diag_3 INTO NAME column_name VALUE code)
WHERE code NOT IN ('?', '', 'None', 'NULL') AND regexp_matches(code, '[^0-9.-]')
GROUP BY ALL
