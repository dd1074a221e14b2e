WITH m AS ({{count_matrix}}),
bt AS (SELECT sample, bin, sum(total) AS bt FROM m GROUP BY sample, bin),
n AS (SELECT sample, count(*) AS nb FROM bt GROUP BY sample),
s AS (
    SELECT m.sample, m.gene, sum(100.0 * m.total / bt.bt) / any_value(n.nb) AS mean_pct
    FROM m JOIN bt USING (sample, bin) JOIN n USING (sample) GROUP BY m.sample, m.gene
)
SELECT sample, CAST(rk AS INTEGER) AS rank, gene, mean_pct
FROM (SELECT *, row_number() OVER (PARTITION BY sample ORDER BY mean_pct DESC, gene) AS rk FROM s)
WHERE rk <= 30
