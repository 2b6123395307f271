WITH {{listing_numbers}}
SELECT column_name, count(x) AS n_values, avg(x) AS mean_value,
       if(min(x) = max(x), 0, stddev_samp(x)) AS std_dev, min(x) AS min_value,
       quantile_cont(x, 0.05) AS p05, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
       quantile_cont(x, 0.75) AS p75, quantile_cont(x, 0.95) AS p95, max(x) AS max_value,
       if(min(x) = max(x) OR n_values = 2, 0, skewness(x)) AS skew,
       if(min(x) = max(x) OR n_values IN (2, 3), 0, kurtosis(x)) AS excess_kurtosis
FROM numbers
GROUP BY column_name
