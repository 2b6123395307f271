WITH {{typed_readings}}
SELECT snapshot_name, column_name, column_type, n_rows,
       n_rows - count(cell) AS n_missing, count(DISTINCT cell) AS n_distinct,
       100 * n_missing / n_rows AS missing_pct, 100 * n_distinct / n_rows AS distinct_pct,
       avg(number) FILTER (column_type = 'numeric') AS mean_value,
       min(number) FILTER (column_type = 'numeric') AS min_value,
       max(number) FILTER (column_type = 'numeric') AS max_value,
       min(obs_day) FILTER (column_type = 'datetime') AS earliest,
       max(obs_day) FILTER (column_type = 'datetime') AS latest,
       avg(tokens) FILTER (column_type = 'text') AS mean_tokens,
       avg(length(cell)) FILTER (column_type = 'text') AS mean_chars
FROM cells JOIN types USING (snapshot_name, column_name)
GROUP BY snapshot_name, column_name, column_type, n_rows
