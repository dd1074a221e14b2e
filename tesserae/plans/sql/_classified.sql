-- Every distinct primary record with its labelling outcome and aligned blocks.
WITH recs AS ({{_primary_records}}),
blk AS ({{_compat_blocks}}),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY aln_id ORDER BY bid) AS j, count(*) OVER (PARTITION BY aln_id) AS nb
    FROM blk
),
bounds AS ({{exon_boundaries}}),
edges AS (
    SELECT aln_id, bend AS e FROM numbered WHERE j < nb
    UNION ALL
    SELECT aln_id, bstart AS e FROM numbered WHERE j > 1
),
misses AS (
    SELECT aln_id, count(*) FILTER (WHERE b.pos IS NULL) AS missed
    FROM edges LEFT JOIN bounds b ON edges.e = b.pos
    GROUP BY aln_id
),
lists AS (
    SELECT aln_id, list({'start': bstart, 'end': bend} ORDER BY j) AS blocks, max(nb) AS nb
    FROM numbered GROUP BY aln_id
)
SELECT r.aln_id, r.sample, r.ge AS gene, r.cb AS spot,
       CASE WHEN r.ge IS NULL OR r.xf IS NULL OR r.cb IS NULL THEN 'unmapped_gene'
            WHEN r.xf = 'INTRONIC' THEN 'Unspliced'
            WHEN r.xf <> 'EXONIC' THEN 'intergenic'
            WHEN NOT contains(r.cigar, 'N') THEN 'Ambiguous'
            WHEN coalesce(l.nb, 0) > 3 THEN 'multi_blocks'
            WHEN coalesce(l.nb, 0) < 2 THEN 'unmapped_gene'
            WHEN coalesce(m.missed, 0) = 0 THEN 'Spliced'
            ELSE 'splice_beyond' END AS outcome,
       CASE WHEN starts_with(r.rname, 'chr') THEN 'NORMAL' ELSE 'Contig' END AS chr_type,
       coalesce(l.blocks, []) AS blocks
FROM recs r LEFT JOIN lists l USING (aln_id) LEFT JOIN misses m USING (aln_id)
