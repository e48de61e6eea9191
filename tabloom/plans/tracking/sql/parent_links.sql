SELECT DISTINCT written.artifact_id, used.artifact_id AS parent_id
FROM lineage_events AS written JOIN lineage_events AS used USING (execution_id)
WHERE written.event_type IN ('OUTPUT', 'DECLARED_OUTPUT') AND used.event_type IN ('INPUT', 'DECLARED_INPUT')
