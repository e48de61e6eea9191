SELECT id, clean.encounter_id, batch_id, time_in_hospital, num_medications, insulin, clean.readmitted
FROM {{diabetes_split_load}} JOIN {{diabetes_clean}} AS clean USING (id)
QUALIFY batch_id = min(batch_id) OVER ()
