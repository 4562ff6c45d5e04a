"""strata: layered survey analytics on Spark.

Raw survey exports (typed rows or CSV text) move through bronze, silver and
gold Parquet layers. Every step is a lazy DataFrame built from Spark's own
expressions, so the same code runs in local mode and on a cluster.

Subpackages:
    functions  -- Column builders (code maps, percentage parsing, banding, rates)
    operators  -- generic DataFrame operators (cleaning, measures, quality, history)
    sources    -- table readers, CSV-line parsing and layer writers
    plans      -- the student-survey configuration: rules, analyses and jobs
    streaming  -- incremental ingest and running aggregates with checkpoints
"""

__version__ = "0.1.0"
