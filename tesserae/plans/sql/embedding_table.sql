WITH bm AS ({{bin_metadata}}),
l AS (
    SELECT sample, bin, {{_block_label}} AS cluster, CAST(cx AS DOUBLE) AS x, CAST(cy AS DOUBLE) AS y, n_counts
    FROM bm
)
SELECT sample, bin, cluster, x, y, n_counts, false AS is_label FROM l
UNION ALL
SELECT sample, NULL AS bin, cluster, quantile_cont(x, 0.5) AS x, quantile_cont(y, 0.5) AS y,
       CAST(NULL AS BIGINT) AS n_counts, true AS is_label
FROM l GROUP BY sample, cluster
