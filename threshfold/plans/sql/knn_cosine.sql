WITH vectors AS (SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings WHERE {{usable_embedding}}),
pairs AS (
    SELECT a.vec_id, b.vec_id AS neighbour_id, list_cosine_similarity(a.v, b.v) AS similarity
    FROM vectors a JOIN vectors b ON a.vec_id != b.vec_id
)
SELECT vec_id, (row_number() OVER (PARTITION BY vec_id ORDER BY round(similarity, 9) DESC, neighbour_id))::INT AS neighbour_rank,
       neighbour_id, similarity
FROM pairs
QUALIFY neighbour_rank <= 5
