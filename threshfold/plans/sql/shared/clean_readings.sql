stripped AS (
    SELECT snapshot_name, regexp_replace(COLUMNS(* EXCLUDE snapshot_name), '^[{{space}}]+|[{{space}}]+$', '', 'g')
    FROM station_readings
),
cleaned AS (
    SELECT snapshot_name,
           nullif(regexp_replace(COLUMNS(* EXCLUDE snapshot_name), '^(NA|N/A|n/a|-|null|NULL|None|nan)$', ''), '')
    FROM stripped
)
