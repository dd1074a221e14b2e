SELECT sample, gene, CAST(count(*) FILTER (WHERE total > 0) AS BIGINT) AS n_cells,
       CAST(sum(total) FILTER (WHERE total > 0) AS BIGINT) AS total_counts
FROM ({{_filter_step1}}) GROUP BY sample, gene
HAVING count(*) FILTER (WHERE total > 0) >= 3
