WITH m AS ({{count_matrix}}),
t AS (SELECT sample, bin, sum(spliced) AS ts, sum(unspliced) AS tu FROM m GROUP BY sample, bin),
med AS (
    SELECT sample, quantile_cont(ts, 0.5) FILTER (WHERE ts > 0) AS ms,
           quantile_cont(tu, 0.5) FILTER (WHERE tu > 0) AS mu
    FROM t GROUP BY sample
)
SELECT m.sample, m.bin, m.gene,
       CASE WHEN t.ts > 0 THEN m.spliced * med.ms / t.ts ELSE 0.0 END AS spliced,
       CASE WHEN t.tu > 0 THEN m.unspliced * med.mu / t.tu ELSE 0.0 END AS unspliced
FROM m JOIN t USING (sample, bin) JOIN med USING (sample)
