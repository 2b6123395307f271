arms AS (
    SELECT DISTINCT *, variant_name != 'control' AS treated
    FROM exposures
    WHERE variant_name IS NOT NULL AND isfinite(outcome)
)
