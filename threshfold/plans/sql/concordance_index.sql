WITH {{lifetimes}},
risks AS (
    SELECT tenure, ended, round(100 * monthly_charges) - if(contract = 'one_year', 4700, 0)
                          - if(contract = 'two_year', 9300, 0) + if(internet_service = 'fibre', 4000, 0) AS risk
    FROM lifetimes WHERE isfinite(monthly_charges)
)
SELECT count(*) AS n_pairs, count(*) FILTER (a.risk > b.risk) AS n_concordant, count(*) FILTER (a.risk = b.risk) AS n_tied,
       (n_concordant + n_tied / 2) / nullif(n_pairs, 0) AS c_index
FROM risks a JOIN risks b ON a.ended = 1 AND b.tenure - b.ended >= a.tenure
