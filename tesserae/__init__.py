"""tesserae: spatial transcriptomics and RNA velocity as Spark DataFrame jobs.

Aligned reads are labelled spliced, unspliced or ambiguous, counted per gene on a
square grid of chip spots inside a tissue mask, and assembled into long-form
bin x gene tables.  Quality control, normalisation, embeddings, neighbour graphs,
clustering, marker tests and RNA velocity run on those tables.

Layout:
    sources/    readers and writers (Parquet tables, SAM/GTF text, GEM files, data sets)
    functions/  column expressions (CIGAR walks, spot parsing, GTF attributes)
    operators/  DataFrame -> DataFrame operators, one module per topic
    plans/      end-to-end jobs taking (spark, data_dir) and returning a DataFrame
    streaming/  Structured Streaming versions of the read-counting jobs
"""

__version__ = "0.1.0"
