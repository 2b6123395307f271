SELECT interaction_id, row_number() OVER (ORDER BY event_time, interaction_id) - 1 AS row_no,
       CASE WHEN row_no < 8 * count(*) OVER () // 10 THEN 'train'
            WHEN row_no < 9 * count(*) OVER () // 10 THEN 'validation' ELSE 'test' END AS split
FROM (SELECT DISTINCT * FROM interactions)
