SELECT review_id, lower(sentiment) AS sentiment,
       (list_position(['negative', 'neutral', 'positive'], lower(sentiment)) - 1)::INT AS label_idx,
       len(regexp_extract_all(coalesce(body, ''), '[\x{0900}-\x{097F}]'))::INT AS n_devanagari,
       len(regexp_extract_all(coalesce(body, ''), '[A-Za-z]'))::INT AS n_roman,
       CASE WHEN n_devanagari + n_roman = 0 THEN 'unknown' WHEN n_devanagari > 4 * n_roman THEN 'devanagari'
            WHEN n_roman > 4 * n_devanagari THEN 'roman' ELSE 'mixed' END AS script
FROM reviews
WHERE lower(sentiment) IN ('negative', 'neutral', 'positive')
