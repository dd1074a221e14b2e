WITH expr AS (
  SELECT * FROM ({{log_normalized}})
), bins AS (
  SELECT DISTINCT sample, bin, cx, cy FROM ({{count_matrix}})
), beside AS (
  SELECT a.sample, a.bin AS i, b.bin AS j
  FROM bins a JOIN bins b ON a.sample = b.sample AND abs(a.cx - b.cx) + abs(a.cy - b.cy) = 1
), degree AS (
  SELECT sample, bin, (SELECT count(*) FROM beside s WHERE s.sample = b.sample AND s.i = b.bin) AS d FROM bins b
), grid AS (
  SELECT sample, count(*)::DOUBLE AS n, sum(d)::DOUBLE AS w, sum(d * d)::DOUBLE AS dd FROM degree GROUP BY sample
), z AS (
  SELECT b.sample, b.bin, g.gene, coalesce(e.value, 0) AS v,
         coalesce(e.value, 0) - avg(coalesce(e.value, 0)) OVER (PARTITION BY b.sample, g.gene) AS z
  FROM bins b JOIN (SELECT DISTINCT sample, gene FROM expr) g ON b.sample = g.sample
  LEFT JOIN expr e ON e.sample = b.sample AND e.bin = b.bin AND e.gene = g.gene
), own AS (
  SELECT sample, gene, count(*) FILTER (v > 0) AS n_bins, sum(z * z) AS zz, min(v) = max(v) AS constant
  FROM z GROUP BY sample, gene
), pairs AS (
  SELECT a.sample, a.gene, sum(a.z * b.z) AS zizj
  FROM beside s JOIN z a ON a.sample = s.sample AND a.bin = s.i JOIN z b ON b.sample = s.sample AND b.bin = s.j AND b.gene = a.gene
  GROUP BY a.sample, a.gene
), moran AS (
  SELECT o.sample, o.gene, o.n_bins, CASE WHEN w > 0 AND NOT constant THEN n / w * zizj / zz END AS morans_i,
         -1 / (n - 1) AS e, (2 * n * n * w - 4 * n * dd + 3 * w * w) / ((n * n - 1) * w * w) - 1 / ((n - 1) * (n - 1)) AS var
  FROM own o JOIN grid USING (sample) LEFT JOIN pairs p ON p.sample = o.sample AND p.gene = o.gene
)
SELECT sample, gene, n_bins, morans_i, CASE WHEN var > 0 THEN (morans_i - e) / sqrt(var) END AS z_score FROM moran
