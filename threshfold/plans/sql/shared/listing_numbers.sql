numbers AS (
    SELECT column_name, if(isfinite(cell), cell, NULL) AS x
    FROM (SELECT area_sqft, bedrooms, bathrooms, age_years, floor_no, total_floors, price_lakh FROM listings)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
