SELECT sample, bin,
       CAST(count(*) FILTER (WHERE total > 0) AS BIGINT) AS n_genes_by_counts,
       CAST(sum(total) AS BIGINT) AS total_counts,
       ln(1 + count(*) FILTER (WHERE total > 0)) AS log1p_n_genes_by_counts,
       ln(1 + sum(total)) AS log1p_total_counts
FROM ({{count_matrix}}) GROUP BY sample, bin
