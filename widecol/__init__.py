"""widecol: sparse, versioned, keyed tables and the logs that feed them, on Spark.

A table is a DataFrame of cells ``(table_name, row_key, family, qualifier, ts,
seq, value)``; every operator takes and returns DataFrames and leaves planning
to Catalyst. Subpackages:

- ``functions``: column expressions (splitting, byte encodings, digests).
- ``sources``: readers for stored cells, text lines and landing files.
- ``operators``: DataFrame -> DataFrame building blocks (versions, reads,
  mutations, paging, layout, text, cleaning, groups, profiling).
- ``plans``: end-to-end batch jobs over a folder of input tables.
- ``streaming``: Structured Streaming jobs with checkpointed, exactly-once sinks.
"""

__version__ = "0.1.0"
