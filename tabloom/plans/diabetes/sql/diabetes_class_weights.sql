SELECT id, readmitted,
       count(*) OVER () / (count(DISTINCT readmitted) OVER () * count(*) OVER (PARTITION BY readmitted)) AS class_weight
FROM {{diabetes_clean}}
