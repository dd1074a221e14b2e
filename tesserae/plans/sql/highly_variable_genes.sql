WITH l AS ({{log_normalized}}),
n AS (SELECT sample, count(DISTINCT bin) AS nb FROM l GROUP BY sample),
s AS (SELECT sample, gene, sum(exp(value) - 1) AS s1, sum((exp(value) - 1) * (exp(value) - 1)) AS s2 FROM l GROUP BY sample, gene),
st AS (
    SELECT s.sample, s.gene, s1 / nb AS mean,
           CASE WHEN nb > 1 THEN (s2 - nb * (s1 / nb) * (s1 / nb)) / (nb - 1) END AS var
    FROM s JOIN n USING (sample)
),
g AS (
    SELECT sample, gene, ln(1 + mean) AS means, CASE WHEN var > 0 THEN ln(var / mean) END AS dispersion FROM st
),
r AS (SELECT sample, min(means) AS lo, max(means) AS hi FROM g GROUP BY sample),
gb AS (
    SELECT g.*, CASE WHEN r.hi = r.lo THEN 0 ELSE least(CAST(floor(20 * (g.means - r.lo) / (r.hi - r.lo)) AS INTEGER), 19) END AS bucket
    FROM g JOIN r USING (sample)
),
bs AS (
    SELECT sample, bucket, avg(dispersion) AS dm, stddev_samp(dispersion) AS dsd, count(dispersion) AS dn
    FROM gb GROUP BY sample, bucket
),
z AS (
    SELECT gb.sample, gb.gene, gb.means, gb.dispersion,
           CASE WHEN gb.dispersion IS NULL THEN NULL
                WHEN bs.dn <= 1 THEN 1.0
                WHEN bs.dsd = 0 THEN NULL
                ELSE (gb.dispersion - bs.dm) / bs.dsd END AS dispersion_norm
    FROM gb JOIN bs USING (sample, bucket)
)
SELECT sample, gene, means, dispersion, dispersion_norm,
       coalesce(means > 0.0125 AND means < 10 AND dispersion_norm > 0.5, false) AS highly_variable
FROM z
