WITH e AS (SELECT sample, min(x) AS mnx, max(x) AS mxx, min(y) AS mny, max(y) AS mxy FROM gem_spots GROUP BY sample),
s AS (SELECT *, row_number() OVER (ORDER BY sample) - 1 AS i, count(*) OVER () AS n FROM e),
p AS (
    SELECT *, CAST(ceil(sqrt(n)) AS BIGINT) AS m,
           (floor(max(mxx - mnx) OVER () / 50) + 1) * 50 AS w,
           (floor(max(mxy - mny) OVER () / 50) + 1) * 50 AS h
    FROM s
)
SELECT g.sample, g.gene,
       CAST(g.x - p.mnx + p.w * floor(p.i / p.m) AS BIGINT) AS x,
       CAST(g.y - p.mny + p.h * (p.i % p.m) AS BIGINT) AS y,
       g.midcounts, g.status
FROM gem_spots g JOIN p USING (sample)
