WITH judged AS (
    SELECT contract, feature, value, count(value) OVER (PARTITION BY contract, feature) AS present,
           CASE WHEN value IS NULL THEN if(required, 'missing_values', NULL)
                WHEN contract = 'curated'
                 AND feature || '=' || value IN ('glimepiride_pioglitazone=Steady', 'payer_code=FR')
                THEN NULL
                WHEN NOT list_contains(domain, value) THEN 'unexpected_values' END AS anomaly
    FROM {{encounter_cells}} JOIN {{diabetes_infer_contract}} USING (feature),
         (VALUES ('inferred'), ('curated')) AS versions(contract)
    WHERE side = 'eval'
)
SELECT contract, feature, anomaly, count(*) AS bad_rows,
       coalesce(list_sort(list(DISTINCT value) FILTER (value IS NOT NULL)), []) AS bad_values
FROM judged
WHERE anomaly IS NOT NULL
GROUP BY contract, feature, anomaly
HAVING NOT (contract = 'curated' AND feature = 'medical_specialty' AND anomaly = 'unexpected_values'
            AND 10 * count(*) <= max(present))
