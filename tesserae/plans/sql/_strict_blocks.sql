-- Aligned blocks under the specification walk: operations in written order;
-- M, =, X and D extend the current block, N closes it; I, S, H, P consume nothing.
WITH toks AS (
    SELECT aln_id, pos, regexp_extract_all(cigar, '[0-9]+[MIDNSHP=X]') AS l
    FROM ({{_primary_records}})
),
ops AS (
    SELECT aln_id, pos, k AS w, right(l[k], 1) AS op, CAST(left(l[k], length(l[k]) - 1) AS BIGINT) AS n
    FROM (SELECT aln_id, pos, l, unnest(generate_series(1, len(l))) AS k FROM toks WHERE len(l) > 0)
),
walked AS (
    SELECT *,
           pos + coalesce(sum(CASE WHEN op IN ('M', '=', 'X', 'D', 'N') THEN n ELSE 0 END)
                 OVER (PARTITION BY aln_id ORDER BY w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS cur,
           coalesce(sum(CASE WHEN op = 'N' THEN 1 ELSE 0 END)
                 OVER (PARTITION BY aln_id ORDER BY w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS seg
    FROM ops
)
SELECT aln_id, seg AS bid, min(cur) AS bstart, max(cur + n - 1) AS bend
FROM walked WHERE op IN ('M', '=', 'X', 'D') AND n > 0
GROUP BY aln_id, seg
