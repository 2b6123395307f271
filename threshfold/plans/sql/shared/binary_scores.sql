scores AS (
    SELECT DISTINCT * FROM predictions WHERE task = 'binary' AND true_class IN (0, 1) AND score BETWEEN 0 AND 1
)
