WITH m1 AS ({{_filter_step1}}),
g AS (SELECT sample, gene FROM m1 GROUP BY sample, gene HAVING count(*) FILTER (WHERE total > 0) >= 3),
q2 AS (
    SELECT sample, bin, CAST(count(*) FILTER (WHERE total > 0) AS BIGINT) AS n_genes_by_counts,
           CAST(sum(total) AS BIGINT) AS total_counts
    FROM m1 JOIN g USING (sample, gene) GROUP BY sample, bin
)
SELECT * FROM q2 WHERE total_counts < 60000 AND total_counts > 0
