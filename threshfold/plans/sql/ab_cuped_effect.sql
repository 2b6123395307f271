WITH {{adjusted_arms}},
effects AS (
    SELECT experiment_id, count(*) FILTER (NOT treated) AS n_control, count(*) FILTER (treated) AS n_treatment, theta,
           var_samp(outcome) AS raw_variance, var_samp(adjusted_outcome) AS adjusted_variance,
           if(raw_variance = 0, 0, 100 * (1 - adjusted_variance / raw_variance)) AS reduction_pct,
           avg(outcome) FILTER (treated) - avg(outcome) FILTER (NOT treated) AS raw_effect,
           avg(adjusted_outcome) FILTER (treated) - avg(adjusted_outcome) FILTER (NOT treated) AS adjusted_effect,
           1.96 * sqrt(var_samp(adjusted_outcome) FILTER (treated) / n_treatment
                       + var_samp(adjusted_outcome) FILTER (NOT treated) / n_control) AS margin
    FROM adjusted
    GROUP BY experiment_id, theta
)
SELECT * EXCLUDE margin, adjusted_effect - margin AS ci_lower, adjusted_effect + margin AS ci_upper
FROM effects
WHERE n_control >= 2 AND n_treatment >= 2
