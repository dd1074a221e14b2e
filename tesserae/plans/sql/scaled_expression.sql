WITH l AS ({{log_normalized}}),
n AS (SELECT sample, count(DISTINCT bin) AS nb FROM l GROUP BY sample),
st AS (
    SELECT l.sample, l.gene, sum(value) / any_value(nb) AS mean,
           CASE WHEN any_value(nb) > 1
                THEN (sum(value * value) - any_value(nb) * (sum(value) / any_value(nb)) * (sum(value) / any_value(nb))) / (any_value(nb) - 1) END AS var
    FROM l JOIN n USING (sample) GROUP BY l.sample, l.gene
),
sd AS (SELECT sample, gene, mean, CASE WHEN var IS NULL OR var <= 0 THEN 1.0 ELSE sqrt(var) END AS sd FROM st)
SELECT l.sample, l.bin, l.gene, least((l.value - sd.mean) / sd.sd, 10) AS value, least(-sd.mean / sd.sd, 10) AS zero_value
FROM l JOIN sd USING (sample, gene)
