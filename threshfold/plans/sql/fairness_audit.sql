WITH {{binary_scores}},
cuts AS (SELECT model_name, quantile_cont(age, [0.25, 0.5, 0.75]) FILTER (isfinite(age)) AS edges FROM scores GROUP BY ALL),
members AS (
    SELECT model_name, true_class = 1 AS is_one, score > 0.5 AS said_one, unnest(['sex', 'pclass', 'age']) AS feature,
           coalesce(unnest([sex, pclass::VARCHAR,
                            if(NOT isnan(age), 'q' || 1 + len([e FOR e IN edges IF e < age]), NULL)]), 'missing')
               AS slice_name
    FROM scores JOIN cuts USING (model_name)
),
slices AS (
    SELECT model_name, feature, slice_name, count(*) AS n_examples, avg((is_one = said_one)::INT) AS accuracy,
           list_avg([2 * count_if(is_one AND said_one) / nullif(count_if(is_one) + count_if(said_one), 0),
                     2 * count_if(NOT is_one AND NOT said_one) / nullif(count_if(NOT is_one) + count_if(NOT said_one), 0)])
               AS macro_f1,
           avg(said_one::INT) AS selection_rate, avg(is_one::INT) AS base_rate,
           count_if(said_one AND NOT is_one) / greatest(count_if(NOT is_one), 1) AS fpr,
           count_if(is_one AND NOT said_one) / greatest(count_if(is_one), 1) AS fnr
    FROM members GROUP BY model_name, feature, slice_name HAVING n_examples >= 10
)
SELECT *, max(accuracy) OVER m / min(nullif(accuracy, 0)) OVER m AS accuracy_disparity,
       if(min(selection_rate) OVER m = 0, 'inf'::DOUBLE, max(selection_rate) OVER m / min(selection_rate) OVER m)
           AS selection_disparity
FROM slices
WINDOW m AS (PARTITION BY model_name)
