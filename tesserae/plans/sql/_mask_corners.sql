-- Distinct tissue-mask bin corners that parse as two integers.
SELECT DISTINCT sample,
       TRY_CAST(regexp_extract(spot, '^([+-]?[0-9]+)_([+-]?[0-9]+)$', 1) AS BIGINT) AS x,
       TRY_CAST(regexp_extract(spot, '^([+-]?[0-9]+)_([+-]?[0-9]+)$', 2) AS BIGINT) AS y
FROM tissue_mask
WHERE regexp_matches(spot, '^([+-]?[0-9]+)_([+-]?[0-9]+)$')
