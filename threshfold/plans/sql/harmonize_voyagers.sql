WITH mapped AS (
    SELECT passenger_id, if(isnan(age), NULL, age) AS age,
           coalesce(list_sum([x FOR x IN [room_service, food_court, shopping_mall, spa, vr_deck] IF NOT isnan(x)]), 0)
               AS fare,
           if(vip, 1, 0) AS sibsp, if(cryo_sleep, 0, 1) AS parch, NULL::VARCHAR AS sex,
           CASE WHEN cabin IS NULL THEN 'U' WHEN regexp_matches(cabin, '^\p{L}') THEN cabin[1] ELSE 'F' END AS deck,
           CASE WHEN deck IN ('A', 'B', 'T') THEN 1 WHEN deck IN ('C', 'D') THEN 2 ELSE 3 END AS pclass,
           CASE home_planet WHEN 'Europa' THEN 'C' WHEN 'Mars' THEN 'Q' ELSE 'S' END AS embarked,
           coalesce([word FOR word IN regexp_extract_all(full_name, '[\p{L}\p{N}_]+')
                     IF word IN ('Mr', 'Mrs', 'Miss', 'Ms', 'Dr', 'Master', 'Rev')][1], 'Unknown') AS title,
           if(transported, 1, 0) AS survived
    FROM passengers WHERE manifest = 'starship'
)
{{family_features}}
