-- Aligned blocks of every primary record under the default walk: operations are
-- reversed on the reverse strand; M emits a block, M/N/D/S advance the cursor; an
-- I or D of length <= 5 between two M operations joins their blocks.
WITH toks AS (
    SELECT aln_id, pos, flag, regexp_extract_all(cigar, '[0-9]+[MIDNSHP=X]') AS l
    FROM ({{_primary_records}})
),
ops AS (
    SELECT aln_id, pos,
           CASE WHEN (flag & 16) <> 0 THEN len(l) - k + 1 ELSE k END AS w,
           right(l[k], 1) AS op,
           CAST(left(l[k], length(l[k]) - 1) AS BIGINT) AS n
    FROM (SELECT aln_id, pos, flag, l, unnest(generate_series(1, len(l))) AS k FROM toks WHERE len(l) > 0)
),
walked AS (
    SELECT *,
           pos + coalesce(sum(CASE WHEN op IN ('M', 'N', 'D', 'S') THEN n ELSE 0 END)
                 OVER (PARTITION BY aln_id ORDER BY w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS cur,
           lag(op, 1) OVER (PARTITION BY aln_id ORDER BY w) AS op1,
           lag(n, 1) OVER (PARTITION BY aln_id ORDER BY w) AS n1,
           lag(op, 2) OVER (PARTITION BY aln_id ORDER BY w) AS op2
    FROM ops
),
ms AS (
    SELECT aln_id, w, cur, n,
           sum(CASE WHEN coalesce(op1 IN ('I', 'D') AND n1 <= 5 AND op2 = 'M', false) THEN 0 ELSE 1 END)
               OVER (PARTITION BY aln_id ORDER BY w) AS bid
    FROM walked WHERE op = 'M'
)
SELECT aln_id, bid, min(cur) AS bstart, max(cur + n - 1) AS bend
FROM ms GROUP BY aln_id, bid
