WITH c AS ({{_snapped_calls}}),
m AS ({{_mask_corners}})
SELECT c.sample, c.gene, c.x, c.y, c.status, CAST(count(*) AS BIGINT) AS midcounts
FROM c SEMI JOIN m ON c.sample = m.sample AND c.x = m.x AND c.y = m.y
GROUP BY c.sample, c.gene, c.x, c.y, c.status
