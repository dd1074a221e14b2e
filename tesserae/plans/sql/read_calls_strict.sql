-- Labelling under the specification walk, with edges matched by side and chromosome.
WITH recs AS ({{_primary_records}}),
blk AS ({{_strict_blocks}}),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY aln_id ORDER BY bid) AS j, count(*) OVER (PARTITION BY aln_id) AS nb
    FROM blk
),
bounds AS (
    SELECT DISTINCT chrom, side, CAST(p AS BIGINT) AS pos
    FROM (
        SELECT trim(chrom) AS chrom, 'start' AS side, unnest(range(start - 5, start + 6)) AS p
        FROM annotation WHERE contains(trim(feature), 'exon') AND start IS NOT NULL
        UNION ALL
        SELECT trim(chrom) AS chrom, 'end' AS side, unnest(range("end" - 5, "end" + 6)) AS p
        FROM annotation WHERE contains(trim(feature), 'exon') AND "end" IS NOT NULL
    )
),
edges AS (
    SELECT n.aln_id, 'end' AS side, n.bend AS e, regexp_replace(r.rname, '^chr', '') AS chrom
    FROM numbered n JOIN recs r USING (aln_id) WHERE n.j < n.nb
    UNION ALL
    SELECT n.aln_id, 'start' AS side, n.bstart AS e, regexp_replace(r.rname, '^chr', '') AS chrom
    FROM numbered n JOIN recs r USING (aln_id) WHERE n.j > 1
),
misses AS (
    SELECT edges.aln_id, count(*) FILTER (WHERE b.pos IS NULL) AS missed
    FROM edges LEFT JOIN bounds b ON edges.e = b.pos AND edges.side = b.side AND edges.chrom = b.chrom
    GROUP BY edges.aln_id
),
lists AS (
    SELECT aln_id, list({'start': bstart, 'end': bend} ORDER BY j) AS blocks, max(nb) AS nb
    FROM numbered GROUP BY aln_id
),
classified AS (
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
)
SELECT aln_id, sample, gene, spot, outcome AS status, chr_type, blocks
FROM classified
WHERE outcome IN ('Spliced', 'Unspliced', 'Ambiguous')
