"""wattline: a Spark-native lakehouse for country-by-year energy data.

The package turns JSON event messages (from a message topic or a landing
folder) into bronze, silver and gold tables, derives energy indicators,
profiles the refined data, serves the dashboard's queries, and trains and
compares regression models of carbon intensity. Every step is a DataFrame
transformation, so the same code runs in batch and in Structured Streaming.

Subpackages:
  sources    readers and writers at the edges (tables, topic, CSV, layers)
  functions  column expressions (decoding, JSON parsing, casts, indicators)
  operators  DataFrame -> DataFrame steps (refine, stats, dashboard, runs, models)
  plans      jobs of (spark, tables_dir) that read the input tables and run a step
  streaming  the streaming medallion job, its restart and its live monitors
"""

__version__ = "0.1.0"
