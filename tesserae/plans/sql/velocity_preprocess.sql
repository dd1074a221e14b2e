WITH keep AS (
    SELECT f.sample, f.gene FROM ({{filter_shared_counts}}) f
    JOIN ({{highly_variable_genes}}) h ON f.sample = h.sample AND f.gene = h.gene AND h.highly_variable
),
t AS (SELECT sample, bin, gene, ln(1 + value) AS total FROM ({{normalize_total}})),
l AS ({{normalize_layers}})
SELECT l.sample, l.bin, l.gene, t.total, l.spliced, l.unspliced
FROM l JOIN t USING (sample, bin, gene) JOIN keep USING (sample, gene)
