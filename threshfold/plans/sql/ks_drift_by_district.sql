WITH {{clean_readings}},
numbers AS (
    SELECT district, column_name, snapshot_name = 'current' AS is_current, {{cell_number}} AS x
    FROM cleaned UNPIVOT (cell FOR column_name IN (rainfall_mm, temperature_c, humidity_pct))
    WHERE district IS NOT NULL AND snapshot_name IN ('baseline', 'current')
),
gaps AS (
    SELECT *, abs(count_if(is_current) OVER up_to / count_if(is_current) OVER whole
                  - count_if(NOT is_current) OVER up_to / count_if(NOT is_current) OVER whole) AS gap
    FROM numbers WHERE x IS NOT NULL
    WINDOW whole AS (PARTITION BY district, column_name), up_to AS (PARTITION BY district, column_name ORDER BY x)
),
tests AS (
    SELECT district, column_name, count(*) FILTER (NOT is_current) AS n_baseline,
           count(*) FILTER (is_current) AS n_current, max(gap) AS ks_stat
    FROM gaps GROUP BY ALL
)
SELECT *, if(ks_stat = 0, 1, 2 * list_sum([
           pow(-1, k - 1) * exp(-2 * k * k * ks_stat ^ 2 * n_baseline * n_current / (n_baseline + n_current))
           FOR k IN range(1, 1000)])) AS p_value
FROM tests
WHERE n_baseline > 0 AND n_current > 0
