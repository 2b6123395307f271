WITH boxes AS (
    SELECT metro, min(latitude) AS south, max(latitude) AS north, min(longitude) AS west, max(longitude) AS east
    FROM amenities WHERE isfinite(latitude) AND isfinite(longitude) GROUP BY ALL
)
SELECT metro, coalesce(locality, 'unknown') AS locality, count(*) AS n_listings,
       avg(latitude) AS mean_latitude, avg(longitude) AS mean_longitude,
       count(*) FILTER (isfinite(price_lakh)) AS n_priced, avg(price_lakh) FILTER (isfinite(price_lakh)) AS mean_price
FROM listings JOIN boxes USING (metro)
WHERE latitude BETWEEN south AND north AND longitude BETWEEN west AND east
GROUP BY 1, 2
