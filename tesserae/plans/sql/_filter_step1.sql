-- Count-matrix rows of bins with 50 to 1000 detected genes.
WITH m AS ({{count_matrix}}),
q AS (SELECT sample, bin FROM m GROUP BY sample, bin HAVING count(*) FILTER (WHERE total > 0) BETWEEN 50 AND 1000)
SELECT m.* FROM m JOIN q USING (sample, bin)
