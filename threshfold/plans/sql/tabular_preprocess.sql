WITH homes AS (SELECT *, coalesce(listed_at < TIMESTAMP '2024-10-01', false) AS is_train FROM listings),
numbers AS (
    SELECT listing_id, is_train, unnest(range(6)) AS slot,
           unnest([area_sqft, bedrooms, bathrooms, age_years, floor_no, total_floors])::DOUBLE AS x
    FROM homes
),
medians AS (SELECT slot, median(x) FILTER (is_train) AS middle FROM numbers GROUP BY ALL),
filled AS (SELECT * REPLACE (coalesce(x, middle) AS x) FROM numbers JOIN medians USING (slot)),
moments AS (SELECT slot, avg(x) FILTER (is_train) AS m, stddev_pop(x) FILTER (is_train) AS s FROM filled GROUP BY ALL),
standardised AS (
    SELECT listing_id, is_train, list(if(s > 0, (x - m) / s, 0) ORDER BY slot) AS scaled
    FROM filled JOIN moments USING (slot) GROUP BY ALL
),
categories AS (
    SELECT listing_id, is_train, unnest(range(4)) AS slot,
           coalesce(unnest([metro, locality, property_type, furnishing]), 'missing') AS category
    FROM homes
),
indicators AS (
    SELECT listing_id, list((category = known)::INT ORDER BY slot, known) AS one_hot
    FROM categories JOIN (SELECT DISTINCT slot, category AS known FROM categories WHERE is_train) USING (slot)
    GROUP BY ALL
)
SELECT * FROM standardised JOIN indicators USING (listing_id)
