WITH {{bars}}
SELECT symbol, fold, trade_date, if(pos < 21 * fold + 252, 'train', 'test') AS split, close_price
FROM (SELECT *, unnest(range(n // 21))::INT AS fold FROM bars)
WHERE 21 * fold + 273 <= n AND pos - 21 * fold BETWEEN 0 AND 272
