WITH {{clean_readings}},
days AS (SELECT snapshot_name, obs_date AS cell, {{cell_date}} AS obs_day FROM cleaned)
SELECT snapshot_name, obs_day, count(*) AS n_rows FROM days WHERE obs_day IS NOT NULL GROUP BY ALL
