WITH m AS ({{count_matrix}}),
names AS (
    SELECT DISTINCT sample, 'bin' AS kind, bin AS name FROM m
    UNION
    SELECT DISTINCT sample, 'gene' AS kind, gene AS name FROM m
)
SELECT sample, kind, name,
       CAST(row_number() OVER (PARTITION BY sample, kind ORDER BY name) - 1 AS BIGINT) AS code
FROM names
