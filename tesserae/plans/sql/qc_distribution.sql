WITH q AS ({{bin_qc}}),
l AS (
    SELECT sample, 'n_genes_by_counts' AS metric, CAST(n_genes_by_counts AS DOUBLE) AS v FROM q
    UNION ALL
    SELECT sample, 'total_counts' AS metric, CAST(total_counts AS DOUBLE) AS v FROM q
),
s AS (
    SELECT sample, metric, min(v) AS mn, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS med,
           quantile_cont(v, 0.75) AS q3, max(v) AS mx
    FROM l GROUP BY sample, metric
),
b AS (
    SELECT l.sample, l.metric,
           CASE WHEN s.mx = s.mn THEN 0 ELSE least(CAST(floor(20 * (l.v - s.mn) / (s.mx - s.mn)) AS INTEGER), 19) END AS k
    FROM l JOIN s USING (sample, metric)
),
h AS (SELECT sample, metric, k, count(*) AS c FROM b GROUP BY sample, metric, k),
grid AS (SELECT s.sample, s.metric, g.k FROM s CROSS JOIN range(20) AS g(k)),
hist AS (
    SELECT grid.sample, grid.metric, list(CAST(coalesce(h.c, 0) AS BIGINT) ORDER BY grid.k) AS hist
    FROM grid LEFT JOIN h ON grid.sample = h.sample AND grid.metric = h.metric AND grid.k = h.k
    GROUP BY grid.sample, grid.metric
)
SELECT s.sample, s.metric, s.mn AS min, s.q1, s.med AS median, s.q3, s.mx AS max, hist.hist
FROM s JOIN hist USING (sample, metric)
