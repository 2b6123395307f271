WITH {{typed_readings}},
measured AS (
    SELECT snapshot_name = 'current' AS is_current, column_name, column_type, cell,
           CASE column_type WHEN 'numeric' THEN number WHEN 'datetime' THEN obs_day - DATE '1970-01-01'
                            WHEN 'text' THEN length(cell) END AS x
    FROM cells JOIN types USING (snapshot_name, column_name)
    WHERE snapshot_name IN ('current', 'baseline')
),
cuts AS (
    SELECT column_name, quantile_cont(x, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS edges
    FROM measured WHERE NOT is_current GROUP BY ALL
),
binned AS (
    SELECT column_name, is_current,
           CASE WHEN column_type IN ('categorical', 'boolean') THEN cell
                WHEN x IS NOT NULL THEN len([e FOR e IN edges IF round(e, 9) <= x])::VARCHAR END AS bin
    FROM measured LEFT JOIN cuts USING (column_name)
),
shares AS (
    SELECT column_name,
           count_if(is_current) / nullif(sum(count_if(is_current)) OVER (PARTITION BY column_name), 0) AS c,
           count_if(NOT is_current) / nullif(sum(count_if(NOT is_current)) OVER (PARTITION BY column_name), 0) AS b
    FROM binned WHERE bin IS NOT NULL GROUP BY column_name, bin
),
stability AS (
    SELECT column_name, sum((greatest(c, 1e-6) - greatest(b, 1e-6)) * ln(greatest(c, 1e-6) / greatest(b, 1e-6))) AS total
    FROM shares WHERE c + b IS NOT NULL GROUP BY ALL
),
gaps AS (
    SELECT column_name,
           abs(count_if(is_current) OVER up_to / count_if(is_current) OVER whole
               - count_if(NOT is_current) OVER up_to / count_if(NOT is_current) OVER whole) AS gap
    FROM measured WHERE x IS NOT NULL
    WINDOW whole AS (PARTITION BY column_name), up_to AS (PARTITION BY column_name ORDER BY x)
)
SELECT column_name, c.column_type,
       if(c.column_type = b.column_type, coalesce(total, 0), 1) AS psi,
       CASE WHEN psi < 0.10 THEN 'no_drift' WHEN psi < 0.25 THEN 'moderate_drift' ELSE 'severe_drift' END AS psi_label,
       if(c.column_type = 'numeric' AND b.column_type = 'numeric', widest, NULL) AS ks_stat,
       c.n_rows AS n_current, b.n_rows AS n_baseline
FROM types c JOIN types b USING (column_name)
LEFT JOIN stability USING (column_name)
LEFT JOIN (SELECT column_name, max(gap) AS widest FROM gaps GROUP BY ALL) USING (column_name)
WHERE c.snapshot_name = 'current' AND b.snapshot_name = 'baseline'
