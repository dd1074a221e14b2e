-- Positions within 5 of the start or end of any exon row, on any chromosome.
SELECT DISTINCT CAST(p AS BIGINT) AS pos
FROM (
    SELECT unnest(range(e - 5, e + 6)) AS p
    FROM (
        SELECT start AS e FROM annotation WHERE contains(feature, 'exon') AND start IS NOT NULL
        UNION ALL
        SELECT "end" AS e FROM annotation WHERE contains(feature, 'exon') AND "end" IS NOT NULL
    )
)
