-- Layered counts per sample, bin (relative to the sample's minimum corner) and gene.
WITH o AS (SELECT sample, min(x) AS mx, min(y) AS my FROM gem_spots GROUP BY sample),
b AS (
    SELECT g.sample, g.gene, g.midcounts, g.status,
           CAST(floor((g.x - o.mx) / 50) AS BIGINT) AS cx, CAST(floor((g.y - o.my) / 50) AS BIGINT) AS cy
    FROM gem_spots g JOIN o USING (sample)
)
SELECT sample, cx || '_' || cy AS bin, cx, cy, gene,
       CAST(sum(midcounts) AS BIGINT) AS total,
       CAST(sum(CASE WHEN status IN ('Spliced', 'Ambiguous') THEN midcounts ELSE 0 END) AS BIGINT) AS spliced,
       CAST(sum(CASE WHEN status = 'Unspliced' THEN midcounts ELSE 0 END) AS BIGINT) AS unspliced
FROM b GROUP BY sample, cx, cy, gene
