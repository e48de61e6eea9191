WITH RECURSIVE runs AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY experiment, model_name ORDER BY run_id) AS turn FROM {{accuracy_history}}
), replay AS (
    SELECT *, NULL::BIGINT AS champion_run_id, NULL::DOUBLE AS champion_accuracy, accuracy >= 0.85 AS accepted
    FROM runs
    WHERE turn = 1
    UNION ALL
    SELECT runs.*, if(replay.accepted, replay.run_id, replay.champion_run_id),
           if(replay.accepted, replay.accuracy, replay.champion_accuracy) AS to_beat,
           runs.accuracy >= 0.85 AND coalesce(round(runs.accuracy - to_beat, 9) >= 0.005, true)
    FROM replay JOIN runs USING (experiment, model_name)
    WHERE runs.turn = replay.turn + 1
)
SELECT * EXCLUDE (turn) FROM replay
