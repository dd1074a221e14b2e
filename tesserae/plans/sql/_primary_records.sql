-- Distinct mapped primary records with the three tags used for labelling.
SELECT DISTINCT aln_id, sample, flag, rname, pos, cigar,
       tags['GE'] AS ge, tags['XF'] AS xf, tags['CB'] AS cb
FROM alignments
WHERE flag < 256 AND (flag & 4) = 0
