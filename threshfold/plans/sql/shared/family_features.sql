SELECT passenger_id, age, fare, sibsp, parch, sibsp + parch + 1 AS family_size,
       fare / nullif(family_size, 0) AS fare_per_person, sex, pclass, embarked, deck, title,
       if(sibsp = 0 AND parch = 0, 1, 0) AS alone, if(age < 18, 1, 0) AS is_child, if(age >= 60, 1, 0) AS is_elderly,
       survived
FROM mapped
