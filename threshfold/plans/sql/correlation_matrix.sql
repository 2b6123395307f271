WITH cells AS (
    SELECT listing_id, column_name, if(isfinite(cell), cell, NULL) AS x
    FROM listings UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        latitude, longitude, area_sqft, bedrooms, bathrooms, age_years, floor_no, total_floors, price_lakh))
)
SELECT a.column_name AS column_a, b.column_name AS column_b, count(a.x + b.x) AS n_pairs,
       if(isfinite(corr(a.x, b.x)), corr(a.x, b.x), NULL) AS correlation
FROM cells a JOIN cells b USING (listing_id)
GROUP BY ALL
