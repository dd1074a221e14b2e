-- Read calls with the spot parsed (null when it is not two integers) and snapped to the 50-spot grid.
WITH c AS ({{read_calls}}),
p AS (
    SELECT sample, gene, status,
           CASE WHEN regexp_matches(spot, '^([+-]?[0-9]+)_([+-]?[0-9]+)$')
                THEN TRY_CAST(regexp_extract(spot, '^([+-]?[0-9]+)_([+-]?[0-9]+)$', 1) AS BIGINT) END AS x,
           CASE WHEN regexp_matches(spot, '^([+-]?[0-9]+)_([+-]?[0-9]+)$')
                THEN TRY_CAST(regexp_extract(spot, '^([+-]?[0-9]+)_([+-]?[0-9]+)$', 2) AS BIGINT) END AS y
    FROM c
)
SELECT sample, gene, status,
       x - (((x % 50) + 50) % 50) AS x,
       y - (((y % 50) + 50) % 50) AS y
FROM p
