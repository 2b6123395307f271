{{arms}},
-- The error rate allowed at each of five looks: min(0.05, 2 * (1 - Phi(1.959964 * sqrt(5 / k)))).
looks(peek_no, alpha_spent) AS (
    VALUES (1, 1.17264449811967e-05), (2, 1.94191283652239e-03), (3, 1.13964178169743e-02),
           (4, 2.84296295031007e-02), (5, 4.99999981928848e-02)
),
moments AS (
    SELECT experiment_id, peek_no, alpha_spent,
           count(*) FILTER (NOT treated) AS n_control, count(*) FILTER (treated) AS n_treatment,
           avg(outcome) FILTER (treated) - avg(outcome) FILTER (NOT treated) AS effect,
           var_samp(outcome) FILTER (NOT treated) AS vc, var_samp(outcome) FILTER (treated) AS vt
    FROM arms JOIN looks ON exposed_at < DATE '2024-03-04' + 7 * peek_no
    GROUP BY ALL
),
peeks AS (
    SELECT experiment_id, peek_no, n_control, n_treatment, effect,
           ln(0.5) / 2 + effect ^ 2 / (4 * coalesce(nullif(
               (1 / n_control + 1 / n_treatment) * (n_control * vc + n_treatment * vt) / (n_control + n_treatment - 2),
               0), 1e-16)) AS log_ratio,
           alpha_spent,
           CASE WHEN log_ratio > -ln(alpha_spent) THEN 'stop_for_effect'
                WHEN peek_no = 5 THEN 'stop_for_futility' ELSE 'continue' END AS decision
    FROM moments
    WHERE n_control >= 2 AND n_treatment >= 2
)
