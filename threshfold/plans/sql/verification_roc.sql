WITH {{faces}},
pairs AS (
    SELECT a.subject = b.subject AS genuine, list_cosine_similarity(a.v, b.v) AS similarity
    FROM faces a JOIN faces b ON a.photo_id < b.photo_id
    WHERE a.subject IS NOT NULL AND b.subject IS NOT NULL
),
trials AS (SELECT *, 0.30 + 0.65 * step_no / 49 AS threshold FROM (SELECT *, unnest(range(50))::INT AS step_no FROM pairs))
SELECT step_no, threshold, count(*) FILTER (genuine) AS n_genuine, count(*) FILTER (NOT genuine) AS n_impostor,
       count(*) FILTER (genuine AND similarity >= threshold) AS true_accepts,
       count(*) FILTER (NOT genuine AND similarity >= threshold) AS false_accepts,
       true_accepts / n_genuine AS tpr, false_accepts / n_impostor AS fpr
FROM trials
GROUP BY step_no, threshold
HAVING n_genuine > 0 AND n_impostor > 0
