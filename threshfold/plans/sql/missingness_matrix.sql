SELECT listing_id,
       [metro IS NULL, locality IS NULL, coalesce(isnan(latitude), true), coalesce(isnan(longitude), true),
        area_sqft IS NULL, bedrooms IS NULL, bathrooms IS NULL, age_years IS NULL, floor_no IS NULL,
        total_floors IS NULL, property_type IS NULL, furnishing IS NULL, coalesce(isnan(price_lakh), true),
        listed_at IS NULL]::INT[] AS missing_flags,
       list_sum(missing_flags)::INT AS n_missing
FROM listings
