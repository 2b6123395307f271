WITH filled AS (
    SELECT listing_id, listed_at, coalesce(area_sqft, median(area_sqft) OVER (), 0) AS a,
           coalesce(bedrooms, median(bedrooms) OVER (), 0) AS b, coalesce(age_years, median(age_years) OVER (), 0) AS c
    FROM listings
),
products AS (
    SELECT listing_id, listed_at, unnest(range(9)) AS slot, unnest([a, b, c, a * a, a * b, a * c, b * b, b * c, c * c]) AS x
    FROM filled
),
moments AS (SELECT slot, avg(x) AS m, stddev_pop(x) AS s FROM products GROUP BY ALL)
SELECT listing_id, coalesce(year(listed_at), 0)::INT AS listed_year, coalesce(month(listed_at), 0)::INT AS listed_month,
       coalesce(day(listed_at), 0)::INT AS listed_day, coalesce(isodow(listed_at) - 1, 0)::INT AS listed_weekday,
       list(if(s > 0, (x - m) / s, 0) ORDER BY slot) AS terms
FROM products JOIN moments USING (slot)
GROUP BY ALL
