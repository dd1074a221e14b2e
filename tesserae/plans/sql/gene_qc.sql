WITH m AS ({{count_matrix}}),
n AS (SELECT sample, count(DISTINCT bin) AS nb FROM m GROUP BY sample),
g AS (
    SELECT sample, gene, count(*) FILTER (WHERE total > 0) AS nc, sum(total) AS tc
    FROM m GROUP BY sample, gene
)
SELECT sample, gene, CAST(nc AS BIGINT) AS n_cells_by_counts, CAST(tc AS BIGINT) AS total_counts,
       tc / nb AS mean_counts, 100 * (1 - nc / nb) AS pct_dropout_by_counts,
       ln(1 + tc) AS log1p_total_counts, ln(1 + tc / nb) AS log1p_mean_counts
FROM g JOIN n USING (sample)
