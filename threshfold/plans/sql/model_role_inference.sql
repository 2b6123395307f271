WITH cells AS (
    SELECT 'listings' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM listings) UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'subscribers', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM subscribers) UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(*)))
),
storage AS (
    SELECT 'listings' AS table_name, column_name, column_type FROM (DESCRIBE listings)
    UNION ALL
    SELECT 'subscribers', column_name, column_type FROM (DESCRIBE subscribers)
),
present AS (
    SELECT *, if(column_type = 'DOUBLE' AND raw LIKE '%nan', NULL, raw) AS cell, TRY_CAST(cell AS DOUBLE) AS x
    FROM cells JOIN storage USING (table_name, column_name)
)
SELECT table_name, column_name,
       CASE WHEN column_type LIKE 'TIMESTAMP%' THEN 'datetime'
            WHEN column_type LIKE '%INT%' AND count(DISTINCT cell) = count(*) AND max(x) - min(x) + 1 = count(*) THEN 'id'
            WHEN column_type != 'VARCHAR' THEN if(count(*) FILTER (x NOT IN (0, 1)) = 0, 'binary', 'numeric')
            WHEN count(DISTINCT cell) <= 50 THEN 'categorical'
            WHEN count({{cell_date}}) > 0.8 * count(cell) THEN 'datetime'
            WHEN count(DISTINCT cell) = count(*) THEN 'id'
            ELSE 'text' END AS role,
       count(*) - count(cell) AS n_missing, count(DISTINCT cell) AS n_distinct,
       if(n_distinct <= 20 OR role IN ('categorical', 'binary'), 'classification', 'regression') AS task_as_target
FROM present
GROUP BY table_name, column_name, column_type
