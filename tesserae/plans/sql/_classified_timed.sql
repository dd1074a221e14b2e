-- Labelling outcome of every distinct primary record with its write time.
SELECT c.*, a.written_at
FROM ({{_classified}}) c
JOIN (SELECT DISTINCT aln_id, written_at FROM alignments) a USING (aln_id)
