WITH homes AS (SELECT * FROM listings WHERE abs(latitude) <= 90 AND abs(longitude) <= 180),
places AS (SELECT * FROM amenities WHERE geometry_type = 'Point' AND abs(latitude) <= 90 AND abs(longitude) <= 180),
distances AS (
    SELECT listing_id, amenity_kind AS kind,
           2 * 6371 * asin(least(1, sqrt(min(sin(radians(p.latitude - h.latitude) / 2) ^ 2
               + cos(radians(h.latitude)) * cos(radians(p.latitude)) * sin(radians(p.longitude - h.longitude) / 2) ^ 2))))
               AS km
    FROM homes h LEFT JOIN places p USING (metro)
    GROUP BY ALL
),
nearest AS (
    SELECT listing_id,
           coalesce(min(km) FILTER (kind = 'metro_station'), 2.0) AS dist_metro_station_km,
           coalesce(min(km) FILTER (kind = 'hospital'), 1.5) AS dist_hospital_km,
           coalesce(min(km) FILTER (kind = 'school'), 1.0) AS dist_school_km,
           coalesce(min(km) FILTER (kind = 'park'), 0.8) AS dist_park_km,
           coalesce(min(km) FILTER (kind = 'mall'), 2.0) AS dist_mall_km,
           coalesce(min(km) FILTER (kind = 'bus_stop'), 0.4) AS dist_bus_stop_km,
           coalesce(min(km) FILTER (kind = 'commercial_hub'), 2.5) AS dist_commercial_hub_km
    FROM distances
    GROUP BY listing_id
)
SELECT * FROM (SELECT listing_id FROM listings) LEFT JOIN nearest USING (listing_id)
