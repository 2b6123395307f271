WITH {{faces}},
paired AS (
    SELECT photo_id, v, lead(v) OVER (PARTITION BY subject ORDER BY photo_id) AS partner FROM faces WHERE subject IS NOT NULL
),
batched AS (SELECT *, (row_number() OVER (ORDER BY photo_id) - 1) // 256 AS batch_no FROM paired WHERE partner IS NOT NULL),
losses AS (
    SELECT batch_no, ln(sum(exp(list_cosine_similarity(a.v, b.partner) / 0.1)))
                     - any_value(list_cosine_similarity(a.v, a.partner)) / 0.1 AS anchor_loss
    FROM batched a JOIN batched b USING (batch_no)
    GROUP BY batch_no, a.photo_id
)
SELECT batch_no, count(*)::INT AS n_pairs, avg(anchor_loss) AS loss FROM losses GROUP BY ALL
