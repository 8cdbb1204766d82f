"""tidemark: Spark jobs for game-log ingestion, skew-resistant DNS aggregation and word counts.

The package is a library of DataFrame -> DataFrame functions plus a few writers:

* ``operators``  record validation, aggregations, skew strategies, data placement, sketches
* ``functions``  column-level helpers (tokenizer, IP prefix, delimited fields, JSON kinds)
* ``sources``    readers for the raw tables, text folders and typed JSON
* ``sinks``      staging, quarantine, partitioned event tables, text pairs
* ``plans``      whole jobs that read a folder of tables and return a result DataFrame
* ``streaming``  Structured Streaming versions of the classification and counting jobs
"""

__all__ = ["operators", "functions", "sources", "sinks", "plans", "streaming"]
