WITH centred AS (
    SELECT *, avg(x) OVER (PARTITION BY feature) AS overall, avg(x) OVER (PARTITION BY feature, cover_type) AS own
    FROM {{plot_measures}}
), scores AS (
    SELECT feature, count(DISTINCT cover_type) AS classes,
           (sum((own - overall) ** 2) / nullif(classes - 1, 0))
           / nullif(sum((x - own) ** 2) / nullif(count(*) - classes, 0), 0) AS f_score
    FROM centred
    GROUP BY feature
)
SELECT feature, cid::INTEGER AS position, f_score,
       row_number() OVER (ORDER BY f_score DESC NULLS LAST, cid)::INTEGER AS rank, rank <= 8 AS selected
FROM scores JOIN pragma_table_info('forest_cover') ON name = feature
