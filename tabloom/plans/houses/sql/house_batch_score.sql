WITH RECURSIVE nodes AS (
    SELECT model_name, base_value, unnest(nodes, recursive := true) FROM price_models
), walk AS (
    SELECT id, model_name, tree, node FROM houses, nodes WHERE node = 1
    UNION ALL
    SELECT id, model_name, tree, 2 * node + coalesce(
               CASE feature WHEN 'bed' THEN bed::DOUBLE WHEN 'bath' THEN bath WHEN 'acre_lot' THEN acre_lot
                            WHEN 'house_size' THEN house_size END > threshold,
               CASE feature WHEN 'brokered_by' THEN brokered_by WHEN 'status' THEN status WHEN 'street' THEN street
                            WHEN 'city' THEN city WHEN 'state' THEN state ELSE zip_code END = category)::INTEGER
    FROM walk JOIN nodes USING (model_name, tree, node) JOIN houses USING (id)
    WHERE feature IS NOT NULL
)
SELECT model_name, id, base_value + sum(leaf_value) AS prediction, price::DOUBLE - prediction AS residual
FROM walk JOIN nodes USING (model_name, tree, node) JOIN houses USING (id)
WHERE feature IS NULL
GROUP BY model_name, id, base_value, price
