WITH {{bars}}
SELECT symbol, (count(*) // 21)::INT AS n_folds, count(*) AS n_predictions, avg(abs(target - close_price)) AS mae,
       sqrt(avg((target - close_price) ^ 2)) AS rmse, 100 * avg(abs(target - close_price) / target) AS mape,
       mae / 2 AS pinball_p50, avg((target = close_price)::INT) AS directional_accuracy
FROM bars
WHERE pos - 50 >= 252 AND pos - 50 < 252 + (n - 51 - 252) // 21 * 21
GROUP BY symbol
