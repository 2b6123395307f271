lifetimes AS (
    SELECT *, if(lower(churn) IN ('yes', 'true', '1'), 1, 0) AS ended FROM subscribers WHERE tenure >= 0
)
