measurements AS (
    SELECT DISTINCT request_id, features AS x
    FROM specimens
    WHERE len(features) = 4 AND len([v FOR v IN features IF isfinite(v)]) = 4
)
