WITH RECURSIVE {{bars}},
smoothed AS (
    SELECT symbol, pos, [close_price FOR width IN [5, 10, 20, 50]] AS ema FROM bars WHERE pos = 0
    UNION ALL
    SELECT b.symbol, b.pos, [ema[i] + 2 / (width + 1) * (close_price - ema[i]) FOR width, i IN [5, 10, 20, 50]]
    FROM smoothed s JOIN bars b ON b.symbol = s.symbol AND b.pos = s.pos + 1
),
moves AS (
    SELECT *, close_price AS c, ln(c / previous) AS r, greatest(c - previous, 0) AS up, greatest(previous - c, 0) AS down
    FROM bars JOIN smoothed USING (symbol, pos)
)
SELECT symbol, trade_date, close_price,
       lag(c, 1) OVER w AS lag_1, lag(c, 2) OVER w AS lag_2, lag(c, 3) OVER w AS lag_3,
       lag(c, 5) OVER w AS lag_5, lag(c, 10) OVER w AS lag_10, c / previous - 1 AS daily_return, r AS log_return,
       avg(c) OVER w5 AS roll_mean_5, avg(c) OVER w10 AS roll_mean_10,
       avg(c) OVER w20 AS roll_mean_20, avg(c) OVER w50 AS roll_mean_50,
       stddev_samp(c) OVER w5 AS roll_std_5, stddev_samp(c) OVER w10 AS roll_std_10,
       stddev_samp(c) OVER w20 AS roll_std_20, stddev_samp(c) OVER w50 AS roll_std_50,
       min(c) OVER w5 AS roll_min_5, min(c) OVER w10 AS roll_min_10,
       min(c) OVER w20 AS roll_min_20, min(c) OVER w50 AS roll_min_50,
       max(c) OVER w5 AS roll_max_5, max(c) OVER w10 AS roll_max_10,
       max(c) OVER w20 AS roll_max_20, max(c) OVER w50 AS roll_max_50,
       stddev_samp(r) OVER w5 AS volatility_5, stddev_samp(r) OVER w10 AS volatility_10,
       stddev_samp(r) OVER w20 AS volatility_20, stddev_samp(r) OVER w50 AS volatility_50,
       ema[1] AS ema_5, ema[2] AS ema_10, ema[3] AS ema_20, ema[4] AS ema_50,
       if(max(up + down) OVER w5 = 0, 50, 100 - 100 / (1 + avg(up) OVER w5 / avg(down) OVER w5)) AS rsi_5,
       if(max(up + down) OVER w10 = 0, 50, 100 - 100 / (1 + avg(up) OVER w10 / avg(down) OVER w10)) AS rsi_10,
       if(max(up + down) OVER w20 = 0, 50, 100 - 100 / (1 + avg(up) OVER w20 / avg(down) OVER w20)) AS rsi_20,
       if(max(up + down) OVER w50 = 0, 50, 100 - 100 / (1 + avg(up) OVER w50 / avg(down) OVER w50)) AS rsi_50,
       target
FROM moves
WINDOW w AS (PARTITION BY symbol ORDER BY pos),
       w5 AS (PARTITION BY symbol ORDER BY pos ROWS 4 PRECEDING),
       w10 AS (PARTITION BY symbol ORDER BY pos ROWS 9 PRECEDING),
       w20 AS (PARTITION BY symbol ORDER BY pos ROWS 19 PRECEDING),
       w50 AS (PARTITION BY symbol ORDER BY pos ROWS 49 PRECEDING)
QUALIFY pos >= 50 AND target IS NOT NULL
