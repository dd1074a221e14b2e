SELECT sample, bin, gene, ln(1 + value) AS value FROM ({{normalize_total}})
