SELECT sample, gene,
       CAST(sum(CASE WHEN spliced > 0 AND unspliced > 0 THEN spliced + unspliced ELSE 0 END) AS BIGINT) AS shared
FROM ({{count_matrix}}) GROUP BY sample, gene
HAVING sum(CASE WHEN spliced > 0 AND unspliced > 0 THEN spliced + unspliced ELSE 0 END) >= 3
