SELECT sample, bin, cx, cy,
       CAST(sum(total) AS BIGINT) AS n_counts,
       CAST(count(*) FILTER (WHERE total > 0) AS BIGINT) AS n_genes,
       [CAST(cx AS FLOAT), CAST(cy AS FLOAT)] AS spatial
FROM ({{count_matrix}}) GROUP BY sample, bin, cx, cy
