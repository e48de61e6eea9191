WITH nodes AS (
    SELECT base_value, unnest(nodes, recursive := true) FROM price_models WHERE model_name = 'price_boosted'
), expected AS (
    SELECT any_value(base_value) + sum(mean) AS expected_price
    FROM (SELECT base_value, sum(leaf_value * row_count) / max(row_count) AS mean FROM nodes GROUP BY base_value, tree)
)
SELECT id, expected_price, expected_price + coalesce(sum(value), 0) AS prediction,
       coalesce(sum(value) FILTER (feature = 'bed'), 0) AS shap_bed,
       coalesce(sum(value) FILTER (feature = 'bath'), 0) AS shap_bath,
       coalesce(sum(value) FILTER (feature = 'acre_lot'), 0) AS shap_acre_lot,
       coalesce(sum(value) FILTER (feature = 'house_size'), 0) AS shap_house_size,
       coalesce(sum(value) FILTER (feature = 'brokered_by'), 0) AS shap_brokered_by,
       coalesce(sum(value) FILTER (feature = 'status'), 0) AS shap_status,
       coalesce(sum(value) FILTER (feature = 'street'), 0) AS shap_street,
       coalesce(sum(value) FILTER (feature = 'city'), 0) AS shap_city,
       coalesce(sum(value) FILTER (feature = 'state'), 0) AS shap_state,
       coalesce(sum(value) FILTER (feature = 'zip_code'), 0) AS shap_zip_code
FROM (SELECT id, expected_price FROM houses, expected) LEFT JOIN {{player_values}} USING (id)
GROUP BY id, expected_price
