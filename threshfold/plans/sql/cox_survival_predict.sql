WITH {{lifetimes}},
risks AS (
    SELECT *, exp(0.015 * (monthly_charges - 50) - if(contract = 'one_year', 0.7, 0) - if(contract = 'two_year', 1.4, 0)
                  + if(internet_service = 'fibre', 0.6, 0)) AS partial_hazard
    FROM lifetimes WHERE isfinite(monthly_charges)
),
steps AS (SELECT tenure, sum(ended) / sum(sum(partial_hazard)) OVER (ORDER BY tenure DESC) AS step FROM risks GROUP BY tenure),
baseline AS (SELECT tenure, sum(step) OVER (ORDER BY tenure) AS h FROM steps)
SELECT subscriber_id, partial_hazard,
       exp(-partial_hazard * (SELECT coalesce(max(h), 0) FROM baseline WHERE tenure <= 12)) AS survival_12,
       exp(-partial_hazard * (SELECT coalesce(max(h), 0) FROM baseline WHERE tenure <= 36)) AS survival_36,
       exp(-partial_hazard * (SELECT coalesce(max(h), 0) FROM baseline WHERE tenure <= 72)) AS survival_72,
       (SELECT min(tenure) FROM baseline WHERE exp(-h * partial_hazard) <= 0.5) AS median_months
FROM risks
