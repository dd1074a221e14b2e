-- Without a region the whole extent is kept: rows are shifted to the sample origin.
WITH o AS (SELECT sample, min(x) AS mx, min(y) AS my FROM gem_spots GROUP BY sample)
SELECT g.sample, g.gene, g.x - o.mx AS x, g.y - o.my AS y, g.midcounts, g.status
FROM gem_spots g JOIN o USING (sample)
