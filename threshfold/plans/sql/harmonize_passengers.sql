WITH named AS (
    SELECT *, coalesce(pclass, 3) AS class_no, nullif(regexp_extract(full_name, ',\s*([^.]+)\.', 1), '') AS after_comma
    FROM passengers WHERE manifest != 'starship'
),
mapped AS (
    SELECT passenger_id, if(isnan(age), NULL, age) AS age, if(isnan(fare), NULL, fare) AS fare,
           coalesce(sibsp, 0) AS sibsp, coalesce(parch, 0) AS parch,
           if(lower(sex) IN ('f', 'female'), 'female', 'male') AS sex, class_no AS pclass,
           CASE WHEN manifest != 'liner_short' THEN coalesce(embarked, 'S')
                WHEN class_no = 1 THEN 'C' WHEN class_no = 3 THEN 'Q' ELSE 'S' END AS embarked,
           CASE class_no WHEN 1 THEN 'A' WHEN 2 THEN 'D' ELSE 'F' END AS deck,
           coalesce(if(count(after_comma) OVER (PARTITION BY manifest) > 0, trim(after_comma),
                       nullif(regexp_extract(full_name, '^([\p{L}\p{N}_]+)\.', 1), '')), 'Unknown') AS title,
           survived
    FROM named
)
{{family_features}}
