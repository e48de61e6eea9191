WITH shuffled AS (
    SELECT *, row_number() OVER (ORDER BY md5('42:' || id)) AS place, count(*) OVER () AS n, (3 * n + 9) // 10 AS held
    FROM {{diabetes_clean}}
), placed AS (
    SELECT id, encounter_id, readmitted,
           CASE WHEN place <= n - held THEN 'train' WHEN place <= n - held + held // 2 THEN 'validation'
                ELSE 'test' END AS dataset,
           if(dataset = 'train', (place - 1) // 15000 + 1, NULL)::INTEGER AS batch_id
    FROM shuffled
)
SELECT *, nullif(count(batch_id) OVER (PARTITION BY batch_id), 0)::INTEGER AS batch_size FROM placed
