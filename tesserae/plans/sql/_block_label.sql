-- Spatial block label of a grid position: (floor(cx / 8) + 2 * floor(cy / 8)) mod 5, as text.
CAST(CAST((((floor(cx / 8) + 2 * floor(cy / 8)) % 5) + 5) % 5 AS BIGINT) AS VARCHAR)
