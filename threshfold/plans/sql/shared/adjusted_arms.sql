{{arms}},
adjusted AS (
    SELECT *,
           coalesce(covar_samp(outcome, pre_period_outcome) OVER e / nullif(var_samp(pre_period_outcome) OVER e, 0), 0)
               AS theta,
           outcome - theta * (pre_period_outcome - avg(pre_period_outcome) OVER e) AS adjusted_outcome
    FROM arms
    WHERE isfinite(pre_period_outcome)
    WINDOW e AS (PARTITION BY experiment_id)
)
