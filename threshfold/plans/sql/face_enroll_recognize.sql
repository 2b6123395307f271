WITH {{faces}},
sided AS (SELECT *, coalesce(subject IS NOT NULL AND taken_at < TIMESTAMP '2024-07-01', false) AS enrolled FROM faces)
SELECT p.photo_id, g.photo_id AS match_photo_id, g.subject AS match_subject,
       coalesce(list_cosine_similarity(p.v, g.v), 0) AS similarity
FROM sided p LEFT JOIN sided g ON g.enrolled != p.enrolled
WHERE NOT p.enrolled
QUALIFY row_number() OVER (PARTITION BY p.photo_id ORDER BY round(similarity, 9) DESC, g.photo_id) = 1
