billing AS (
    SELECT * REPLACE (if(isfinite(monthly_charges), monthly_charges, 0) AS monthly_charges,
                      coalesce({{cell_number}}, 0) AS total_charges)
    FROM (SELECT *, regexp_replace(total_charges, '^[{{space}}]+|[{{space}}]+$', '', 'g') AS cell FROM subscribers)
)
