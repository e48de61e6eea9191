-- Each leaf of the boosted model with the players on its path and the share of training rows that each lets through.
-- Listings are grouped by the players that they follow, one bit for each.
WITH nodes AS (
    SELECT unnest(nodes, recursive := true) FROM price_models WHERE model_name = 'price_boosted'
), steps AS (
    SELECT leaf.tree, leaf.node, test.feature, test.threshold, test.category, turn.node % 2 = 1 AS passed,
           turn.row_count / test.row_count AS share,
           dense_rank() OVER (PARTITION BY leaf.tree, leaf.node ORDER BY test.feature, test.category) - 1 AS place
    FROM (SELECT *, node >> unnest(range(31)) AS ancestor FROM nodes WHERE feature IS NULL) AS leaf
    JOIN nodes AS turn ON turn.tree = leaf.tree AND turn.node = ancestor
    JOIN nodes AS test ON test.tree = leaf.tree AND test.node = ancestor // 2
), paths AS (
    SELECT tree, node, list({'place': place, 'feature': feature, 'category': category, 'share': share}) AS players
    FROM (SELECT tree, node, place, feature, category, product(share) AS share FROM steps GROUP BY ALL)
    GROUP BY ALL
), turns AS (
    SELECT id, tree, node, ~bit_or((passed != coalesce(
               CASE feature WHEN 'bed' THEN bed::DOUBLE WHEN 'bath' THEN bath WHEN 'acre_lot' THEN acre_lot
                            WHEN 'house_size' THEN house_size END > threshold,
               CASE feature WHEN 'brokered_by' THEN brokered_by WHEN 'status' THEN status WHEN 'street' THEN street
                            WHEN 'city' THEN city WHEN 'state' THEN state ELSE zip_code END = category
           ))::BIGINT << place) AS follows
    FROM houses, steps
    GROUP BY ALL
)
SELECT tree, node, leaf_value, players, follows, ids
FROM (SELECT tree, node, follows, list(id) AS ids FROM turns GROUP BY ALL)
JOIN paths USING (tree, node) JOIN nodes USING (tree, node)
