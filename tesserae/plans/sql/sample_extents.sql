SELECT sample, min(x) AS min_x, max(x) AS max_x, min(y) AS min_y, max(y) AS max_y,
       max(x) - min(x) + 1 AS span_x, max(y) - min(y) + 1 AS span_y,
       CAST(ceil((max(x) - min(x) + 1) / 50) AS BIGINT) AS grid_w,
       CAST(ceil((max(y) - min(y) + 1) / 50) AS BIGINT) AS grid_h
FROM gem_spots GROUP BY sample
