"""sluice: file ingestion and text analytics on Spark.

The package turns a staging-directory workload into DataFrame plans: scan
staged text, gzip and CSV files as lines, clean and publish them as ordered
single files, decode JSON notifications from a topic, copy the files they
name, keep a task-status ledger, and count tokens in batch, per micro-batch
and as a running total.

Layout:
  functions/  column expressions (splitting, hashing, JSON decoding, paths)
  sources/    table, text, gzip, CSV, listing and topic readers
  operators/  DataFrame -> DataFrame transforms over lines, words, bags,
              notifications and the ledger
  sinks/      text, single-file, SequenceFile, topic and ledger writers
  plans/      the ingestion jobs built from the pieces above
  streaming/  Structured Streaming jobs over a topic
"""

__version__ = "0.1.0"
