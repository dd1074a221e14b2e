SELECT trim(chrom) AS chrom, trim(source) AS source, trim(feature) AS feature,
       CAST(start AS BIGINT) AS start, CAST("end" AS BIGINT) AS "end", trim(strand) AS strand,
       CASE WHEN regexp_matches(attributes, '(?:^|;)\s*gene_id\s+"([^"]*)"')
            THEN regexp_extract(attributes, '(?:^|;)\s*gene_id\s+"([^"]*)"', 1) END AS gene_id,
       CASE WHEN regexp_matches(attributes, '(?:^|;)\s*gene_name\s+"([^"]*)"')
            THEN regexp_extract(attributes, '(?:^|;)\s*gene_name\s+"([^"]*)"', 1) END AS gene_name,
       CASE WHEN regexp_matches(attributes, '(?:^|;)\s*transcript_id\s+"([^"]*)"')
            THEN regexp_extract(attributes, '(?:^|;)\s*transcript_id\s+"([^"]*)"', 1) END AS transcript_id,
       TRY_CAST(CASE WHEN regexp_matches(attributes, '(?:^|;)\s*exon_number\s+"([^"]*)"')
            THEN regexp_extract(attributes, '(?:^|;)\s*exon_number\s+"([^"]*)"', 1) END AS INTEGER) AS exon_number
FROM annotation
WHERE NOT starts_with(chrom, '#')
