WITH reads AS (
  SELECT DISTINCT aln_id, sample, tags['CB'] AS cb, tags['GE'] AS ge, tags['UR'] AS ur
  FROM alignments
  WHERE (flag & (4 + 256 + 512 + 2048)) = 0
    AND tags['CB'] IS NOT NULL AND tags['GE'] IS NOT NULL AND tags['UR'] IS NOT NULL
), molecules AS (
  SELECT sample, count(*) AS c FROM reads GROUP BY sample, cb, ge, ur
), kept AS (
  SELECT sample, CAST(percent AS INTEGER) AS percent, sum(percent / 100.0 * c)::DOUBLE AS reads,
         sum(1 - pow(1 - percent / 100.0, c))::DOUBLE AS molecules
  FROM molecules, range(10, 101, 10) AS p(percent)
  GROUP BY sample, percent
)
SELECT *, 1 - molecules / reads AS saturation FROM kept
