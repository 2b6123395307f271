WITH {{lifetimes}},
steps AS (
    SELECT coalesce(contract, 'missing') AS contract_type, tenure,
           (sum(count(*)) OVER (PARTITION BY contract_type ORDER BY tenure DESC))::BIGINT AS n_at_risk,
           sum(ended)::BIGINT AS n_events, sum(1 - ended)::BIGINT AS n_censored
    FROM lifetimes GROUP BY contract_type, tenure
),
curve AS (
    SELECT *, product(1 - n_events / n_at_risk) OVER rising AS survival,
           sum(n_events / (n_at_risk * nullif(n_at_risk - n_events, 0))) OVER rising AS v
    FROM steps WINDOW rising AS (PARTITION BY contract_type ORDER BY tenure)
)
SELECT * EXCLUDE v,
       if(survival IN (0, 1), survival, survival ^ exp(1.959964 * sqrt(v) / abs(ln(survival)))) AS ci_lower,
       if(survival IN (0, 1), survival, survival ^ exp(-1.959964 * sqrt(v) / abs(ln(survival)))) AS ci_upper
FROM curve
