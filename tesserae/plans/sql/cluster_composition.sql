WITH m AS ({{count_matrix}}),
g AS (SELECT DISTINCT regexp_replace(gene, '^\s+|\s+$', '', 'g') AS gene FROM gene_panel),
b AS (
    SELECT DISTINCT sample, sample || '_' || bin AS bin, cx, cy
    FROM m WHERE gene IN (SELECT gene FROM g WHERE gene <> '')
),
l AS (SELECT sample, bin, {{_block_label}} AS cluster FROM b),
c AS (SELECT cluster, sample, count(*) AS n FROM l GROUP BY cluster, sample)
SELECT cluster, sample, CAST(n AS BIGINT) AS n_bins, n / sum(n) OVER (PARTITION BY cluster) AS share FROM c
