WITH rc AS ({{read_rejection_counts}}),
rm AS ({{reads_to_matrix}}),
gm AS ({{count_matrix}}),
s AS (SELECT sample, tissue, source FROM sections),
m AS (
    SELECT rm.* FROM rm WHERE sample IN (SELECT sample FROM s WHERE source = 'bam')
    UNION ALL
    SELECT gm.* FROM gm WHERE sample IN (SELECT sample FROM s WHERE source = 'gem')
),
b AS (
    SELECT sample, bin, count(*) FILTER (WHERE total > 0) AS n_genes, sum(spliced) AS sp, sum(unspliced) AS un
    FROM m GROUP BY sample, bin
),
p AS (
    SELECT sample, count(*) AS n_bins, quantile_cont(n_genes, 0.5) AS median_genes, sum(sp) AS sp, sum(un) AS un
    FROM b GROUP BY sample
)
SELECT s.sample, s.tissue, s.source,
       CASE WHEN s.source = 'bam' THEN CAST(coalesce(rc."primary", 0) AS BIGINT) END AS "primary",
       CASE WHEN s.source = 'bam' THEN CAST(coalesce(rc.spliced + rc.unspliced + rc.ambiguous, 0) AS BIGINT) END AS accepted,
       CAST(coalesce(p.n_bins, 0) AS BIGINT) AS n_bins,
       CAST(p.median_genes AS DOUBLE) AS median_genes,
       CASE WHEN p.sp + p.un > 0 THEN p.un / (p.sp + p.un) END AS unspliced_share
FROM s LEFT JOIN p USING (sample) LEFT JOIN rc USING (sample)
