WITH p AS (SELECT regexp_replace(gene, '^\s+|\s+$', '', 'g') AS gene FROM gene_panel),
c AS (SELECT gene, count(*) AS n_lines FROM p WHERE gene IS NOT NULL AND gene <> '' GROUP BY gene),
k AS (
    SELECT DISTINCT regexp_extract(attributes, '(?:^|;)\s*gene_id\s+"([^"]*)"', 1) AS known_gene
    FROM annotation WHERE regexp_matches(attributes, '(?:^|;)\s*gene_id\s+"([^"]*)"')
)
SELECT c.gene, CAST(c.n_lines AS BIGINT) AS n_lines, k.known_gene IS NOT NULL AS known
FROM c LEFT JOIN k ON c.gene = k.known_gene
