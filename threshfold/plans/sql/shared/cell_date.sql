CASE WHEN regexp_full_match(cell, '\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d') THEN TRY_CAST(replace(cell, '/', '-') AS DATE) END
