SELECT environment, feature,
       CASE WHEN value IS NULL THEN if(required, 'missing_values', NULL)
            WHEN feature != 'race' AND NOT list_contains(domain, value) THEN 'unexpected_values' END AS anomaly,
       count(*) AS bad_rows
FROM {{encounter_cells}} JOIN {{diabetes_infer_contract}} USING (feature),
     (VALUES ('TRAINING'), ('SERVING')) AS environments(environment)
WHERE side = 'serving' AND feature != 'diabetesmed' AND anomaly IS NOT NULL
GROUP BY ALL
UNION ALL
SELECT 'TRAINING', 'diabetesmed', 'missing_column', count(*) FROM encounters WHERE race = 'Asian'
