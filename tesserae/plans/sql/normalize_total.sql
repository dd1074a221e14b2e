SELECT sample, bin, gene, total * 1000000.0 / sum(total) OVER (PARTITION BY sample, bin) AS value
FROM ({{count_matrix}})
