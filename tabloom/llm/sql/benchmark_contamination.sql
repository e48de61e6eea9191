-- DuckDB: each document's words inside windows of benchmark items. No job runs this; the tests compare with it.
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS line, is_item, id,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), runs AS MATERIALIZED (
    SELECT line, is_item, id, start, least(size - start, 10) AS width,
           string_agg(word, ' ') OVER (PARTITION BY line ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM (SELECT line, is_item, id, len(words) AS size, unnest(words) AS word, unnest(range(len(words))) AS start
          FROM texts)
), windows AS MATERIALIZED (
    SELECT id AS item_id, width, run AS phrase FROM runs WHERE is_item AND (start = 0 OR width = 10)
), phrases AS (
    SELECT line, start, widths.width, array_to_string(string_split(run, ' ')[1:widths.width], ' ') AS phrase
    FROM runs, (SELECT DISTINCT width FROM windows) widths WHERE NOT is_item
), hits AS (
    SELECT line, count(DISTINCT place) AS n_hit, list(DISTINCT item_id::VARCHAR) FILTER (item_id NOT NULL) AS item_ids
    FROM (SELECT line, item_id, unnest(range(start, start + width)) AS place
          FROM phrases JOIN windows USING (width, phrase))
    GROUP BY line
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(list_sort(item_ids), ','), '')) AS items_sha256,
       hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (line) WHERE NOT is_item
