WITH {{clean_readings}}
SELECT snapshot_name, column_name, (row_number() OVER (c ORDER BY count(*) DESC, category))::INT AS value_rank,
       category, count(*) AS n_rows, count(*) OVER c AS n_distinct, n_distinct > 50 AS high_cardinality
FROM cleaned
UNPIVOT (category FOR column_name IN (district, state_name, season, station_id, is_coastal, remarks, recorded_by))
GROUP BY snapshot_name, column_name, category
WINDOW c AS (PARTITION BY snapshot_name, column_name)
QUALIFY value_rank <= 10
