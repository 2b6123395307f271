WITH {{lifetimes}},
steps AS (
    SELECT coalesce(contract, 'missing') AS plan, coalesce(internet_service, 'missing') AS service, tenure,
           sum(count(*)) OVER (PARTITION BY plan, service ORDER BY tenure DESC) AS at_risk,
           sum(ended) AS events, sum(1 - ended) AS censored
    FROM lifetimes GROUP BY plan, service, tenure
),
curve AS (SELECT *, product(1 - events / at_risk) OVER (PARTITION BY plan, service ORDER BY tenure) AS s FROM steps),
spans AS (
    SELECT *, lag(s, 1, 1) OVER rising AS s_before, tenure - lag(tenure, 1, 0) OVER rising AS width
    FROM curve WINDOW rising AS (PARTITION BY plan, service ORDER BY tenure)
)
SELECT plan AS contract, service AS internet_service, sum(events)::BIGINT AS n_events, sum(censored)::BIGINT AS n_censored,
       coalesce(min(s) FILTER (tenure <= 12), 1) AS survival_12, coalesce(min(s) FILTER (tenure <= 36), 1) AS survival_36,
       coalesce(min(s) FILTER (tenure <= 72), 1) AS survival_72, min(tenure) FILTER (round(s, 12) <= 0.5) AS median_months,
       sum(width * (s + s_before) / 2) AS mean_months, sum(width * s_before) AS restricted_mean
FROM spans
GROUP BY plan, service
