WITH RECURSIVE links AS MATERIALIZED {{parent_links}}, reached(model_id, node, hops) USING KEY (model_id, node) AS (
    SELECT id, id, 0 FROM artifacts WHERE type_name = 'Model'
    UNION ALL
    SELECT DISTINCT reached.model_id, parent_id, reached.hops + 1
    FROM reached
    JOIN links ON artifact_id = reached.node
    ANTI JOIN recurring.reached AS known ON known.model_id = reached.model_id AND known.node = parent_id
)
SELECT model_id, node AS dataset_id, hops FROM reached JOIN artifacts ON id = node WHERE type_name = 'DataSet'
