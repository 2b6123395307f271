WITH {{billing}},
valued AS (
    SELECT subscriber_id, -1.6 - if(contract = 'one_year', 1, 0) - if(contract = 'two_year', 1.8, 0) AS base,
           1 / (1 + exp(-base - 0.03 * monthly_charges)) - 1 / (1 + exp(-base - 0.03 * 0.9 * monthly_charges)) AS uplift,
           uplift * total_charges - 10 AS expected_value
    FROM billing
)
SELECT subscriber_id, uplift, expected_value, row_number() OVER best_first AS priority,
       sum(expected_value) OVER best_first AS cumulative_return, expected_value > 0 AS targeted
FROM valued
WINDOW best_first AS (ORDER BY round(expected_value, 9) DESC, subscriber_id)
