WITH {{measurements}},
model AS (
    SELECT class_no, intercept, unnest([1, 2, 3, 4]) AS feature_no, unnest(weights) AS weight
    FROM (VALUES (0, 5.905, [-1, 5, -4, -3]), (1, 0, [0, 0, 0, 0]), (2, -35.303, [1, 5, 3, 2])) m(class_no, intercept, weights)
),
cells AS (SELECT unnest([1, 2, 3, 4]) AS feature_no, unnest(x) AS v FROM measurements),
centred AS (SELECT *, avg(v) OVER (PARTITION BY feature_no) AS mean FROM cells)
SELECT class_no, feature_no, avg(abs(weight * (v - mean))) AS importance,
       intercept + sum(weight * mean) OVER (PARTITION BY class_no) AS base_value,
       (row_number() OVER (PARTITION BY class_no ORDER BY importance DESC, feature_no))::INT AS importance_rank
FROM centred JOIN model USING (feature_no)
GROUP BY class_no, feature_no, intercept, weight, mean
