WITH c AS ({{_snapped_calls}}),
m AS ({{_mask_corners}}),
f AS (
    SELECT c.sample, c.x, c.y, m.x IS NOT NULL AS inside
    FROM c LEFT JOIN m ON c.sample = m.sample AND c.x = m.x AND c.y = m.y
)
SELECT sample,
       CAST(count(*) AS BIGINT) AS rows_in,
       CAST(count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS BIGINT) AS rows_parsed,
       CAST(count(*) FILTER (WHERE inside) AS BIGINT) AS rows_kept,
       CASE WHEN count(*) = 0 THEN NULL ELSE count(*) FILTER (WHERE inside) / count(*) END AS kept_fraction
FROM f GROUP BY sample
