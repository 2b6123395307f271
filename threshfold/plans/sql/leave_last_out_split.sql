WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY event_time DESC, interaction_id DESC) AS recency,
           count(*) OVER (PARTITION BY user_id) AS n
    FROM (SELECT DISTINCT * FROM interactions WHERE user_id IS NOT NULL)
)
SELECT interaction_id, user_id, item_id,
       CASE WHEN n >= 3 AND recency = 1 THEN 'test'
            WHEN n >= 3 AND recency = 2 OR n = 2 AND recency = 1 THEN 'validation' ELSE 'train' END AS split
FROM ranked
