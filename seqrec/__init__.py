"""seqrec: sequential-recommendation data work as Spark DataFrame jobs.

Interaction logs become ordered user histories and leak-free training examples;
histories are scored against item vectors for retrieval; logged predictions are
turned into ranking metrics; and streams keep histories and metrics current.

Subpackages:
    functions  -- Column-level helpers (keyed random draws, list parsing, vectors).
    sources    -- Table readers and writers with explicit schemas.
    operators  -- DataFrame -> DataFrame operators (sequences, features, retrieval, metrics).
    plans      -- End-to-end jobs that read a data folder and return a result DataFrame.
    streaming  -- Structured Streaming jobs.
"""

__version__ = "0.1.0"
