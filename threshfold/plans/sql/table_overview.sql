WITH {{clean_readings}},
rows AS (SELECT snapshot_name, list_value(*COLUMNS(* EXCLUDE snapshot_name)) AS cells FROM cleaned)
SELECT snapshot_name, count(*) AS n_rows, max(len(cells))::INT AS n_columns,
       n_rows - count(DISTINCT cells) AS duplicate_rows, n_rows * n_columns AS n_cells,
       (n_cells - sum(list_count(cells)))::BIGINT AS missing_cells,
       100 * duplicate_rows / n_rows AS duplicate_pct, 100 * missing_cells / n_cells AS missing_pct
FROM rows
GROUP BY snapshot_name
