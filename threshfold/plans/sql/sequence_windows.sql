WITH {{bars}},
standardised AS (
    SELECT *,
           if(stddev_pop(close_price) OVER s = 0, 0,
              (close_price - avg(close_price) OVER s) / (stddev_pop(close_price) OVER s + 1e-8)) AS c,
           if(stddev_pop(volume) OVER s = 0, 0, (volume - avg(volume) OVER s) / (stddev_pop(volume) OVER s + 1e-8)) AS v
    FROM bars WINDOW s AS (PARTITION BY symbol)
)
SELECT symbol, trade_date, list(c) OVER w AS close_window, list(v) OVER w AS volume_window, target
FROM standardised
WINDOW w AS (PARTITION BY symbol ORDER BY pos ROWS 29 PRECEDING)
QUALIFY pos >= 29 AND target IS NOT NULL
