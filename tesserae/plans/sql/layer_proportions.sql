WITH m AS ({{count_matrix}}),
b AS (
    SELECT sample, bin, any_value(cx) AS cx, any_value(cy) AS cy, sum(spliced) AS s, sum(unspliced) AS u
    FROM m GROUP BY sample, bin HAVING sum(spliced) + sum(unspliced) > 0
),
l AS (SELECT sample, {{_block_label}} AS cluster, s / (s + u) AS share FROM b)
SELECT sample, CAST(NULL AS VARCHAR) AS cluster, CAST(count(*) AS BIGINT) AS n_bins,
       avg(share) AS spliced_share, 1 - avg(share) AS unspliced_share
FROM l GROUP BY sample
UNION ALL
SELECT sample, cluster, CAST(count(*) AS BIGINT) AS n_bins, avg(share) AS spliced_share, 1 - avg(share) AS unspliced_share
FROM l GROUP BY sample, cluster
