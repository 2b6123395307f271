latest AS (
    SELECT * FROM price_bars QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY bar_id DESC) = 1
),
bars AS (
    SELECT *, row_number() OVER w - 1 AS pos, count(*) OVER (PARTITION BY symbol) AS n,
           lead(close_price) OVER w AS target, lag(close_price) OVER w AS previous
    FROM latest
    WHERE isfinite(open_price + high_price + low_price + close_price + volume) AND close_price > 0
    WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
)
