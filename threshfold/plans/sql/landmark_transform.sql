WITH points AS (
    SELECT photo_id, unnest(landmarks)[1]::DOUBLE AS x, unnest(landmarks)[2]::DOUBLE AS y,
           unnest([38.2946, 73.5318, 56.0252, 41.5493, 70.7299])::DOUBLE AS u,
           unnest([51.6963, 51.5014, 71.7366, 92.3655, 92.2041])::DOUBLE AS v
    FROM photos
    WHERE album = 'face' AND len(landmarks) = 5 AND len([p FOR p IN landmarks IF len(p) = 2 AND isfinite(p[1] + p[2])]) = 5
),
maps AS (
    SELECT photo_id,
           coalesce((covar_pop(x, u) + covar_pop(y, v)) / nullif(var_pop(x) + var_pop(y), 0), 1) AS a,
           coalesce((covar_pop(x, v) - covar_pop(y, u)) / nullif(var_pop(x) + var_pop(y), 0), 0) AS b,
           avg(u) - a * avg(x) + b * avg(y) AS shift_x, avg(v) - b * avg(x) - a * avg(y) AS shift_y
    FROM points GROUP BY photo_id
)
SELECT maps.*, sqrt(a * a + b * b) AS scale,
       sqrt(sum((a * x - b * y + shift_x - u) ^ 2 + (b * x + a * y + shift_y - v) ^ 2) / 10) AS residual
FROM maps JOIN points USING (photo_id)
GROUP BY ALL
