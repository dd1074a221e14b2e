SELECT aln_id, sample, gene, spot, outcome AS status, chr_type, blocks
FROM ({{_classified}})
WHERE outcome IN ('Spliced', 'Unspliced', 'Ambiguous')
