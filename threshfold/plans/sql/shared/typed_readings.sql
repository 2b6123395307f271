{{clean_readings}},
cells AS (
    SELECT *, {{cell_number}} AS number, {{cell_date}} AS obs_day,
           len(regexp_extract_all(cell, '[^{{space}}]+')) AS tokens
    FROM (SELECT DISTINCT * FROM cleaned) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE snapshot_name)))
),
types AS (
    SELECT snapshot_name, column_name, count(*) AS n_rows,
           CASE WHEN count(cell) = 0 THEN 'empty'
                WHEN count(number) >= 0.9 * count(cell) THEN 'numeric'
                WHEN count(obs_day) >= 0.8 * count(cell) THEN 'datetime'
                WHEN count(DISTINCT lower(cell)) = 2 THEN 'boolean'
                WHEN count(DISTINCT cell) > 0.5 * count(*) AND avg(tokens) > 4 THEN 'text'
                ELSE 'categorical' END AS column_type
    FROM cells
    GROUP BY ALL
)
