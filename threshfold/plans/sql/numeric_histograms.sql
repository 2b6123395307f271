WITH {{listing_numbers}},
spans AS (SELECT column_name, min(x) AS lo, max(x) AS hi FROM numbers WHERE x IS NOT NULL GROUP BY ALL),
bins AS (SELECT *, unnest(range(if(lo = hi, 1, 40)))::INT AS bin_no FROM spans),
placed AS (
    SELECT column_name, x, if(lo = hi, 0, least(39, floor((40 * (x - lo)) / (hi - lo))))::INT AS bin_no
    FROM numbers JOIN spans USING (column_name)
)
SELECT column_name, bin_no, lo + bin_no * (hi - lo) / 40 AS lower_edge, lo + (bin_no + 1) * (hi - lo) / 40 AS upper_edge,
       count(x) AS n_values
FROM bins LEFT JOIN placed USING (column_name, bin_no)
GROUP BY ALL
