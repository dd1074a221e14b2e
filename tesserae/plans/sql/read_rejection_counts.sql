WITH c AS ({{_classified}}),
per AS (
    SELECT sample,
           count(*) AS primary_n,
           count(*) FILTER (WHERE outcome = 'Spliced') AS spliced,
           count(*) FILTER (WHERE outcome = 'Unspliced') AS unspliced,
           count(*) FILTER (WHERE outcome = 'Ambiguous') AS ambiguous,
           count(*) FILTER (WHERE outcome = 'unmapped_gene') AS unmapped_gene,
           count(*) FILTER (WHERE outcome = 'intergenic') AS intergenic,
           count(*) FILTER (WHERE outcome = 'multi_blocks') AS multi_blocks,
           count(*) FILTER (WHERE outcome = 'splice_beyond') AS splice_beyond
    FROM c GROUP BY sample
)
SELECT s.sample,
       CAST(coalesce(primary_n, 0) AS BIGINT) AS "primary",
       CAST(coalesce(spliced, 0) AS BIGINT) AS spliced,
       CAST(coalesce(unspliced, 0) AS BIGINT) AS unspliced,
       CAST(coalesce(ambiguous, 0) AS BIGINT) AS ambiguous,
       CAST(coalesce(unmapped_gene, 0) AS BIGINT) AS unmapped_gene,
       CAST(coalesce(intergenic, 0) AS BIGINT) AS intergenic,
       CAST(coalesce(multi_blocks, 0) AS BIGINT) AS multi_blocks,
       CAST(coalesce(splice_beyond, 0) AS BIGINT) AS splice_beyond
FROM (SELECT DISTINCT sample FROM alignments) s LEFT JOIN per USING (sample)
