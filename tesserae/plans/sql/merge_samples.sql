WITH m AS ({{count_matrix}}),
g AS (SELECT DISTINCT regexp_replace(gene, '^\s+|\s+$', '', 'g') AS gene FROM gene_panel)
SELECT m.sample || '_' || m.bin AS bin, m.sample, m.gene, m.total, m.spliced, m.unspliced
FROM m WHERE m.gene IN (SELECT gene FROM g WHERE gene <> '')
