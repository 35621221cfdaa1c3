"""streamlens: keyed event processing on Apache Spark.

Composable ``DataFrame -> DataFrame`` functions for sensor readings and text
lines: parsing and validation, tokenizing and word counts, threshold routing
and stream merging, per-key running aggregates, time/count/session windows,
approximate sketches, and file/message/table pipelines that run in batch and
in Structured Streaming.

Layout:

- ``streamlens.functions``  column expressions (split rules, UTF-16 length,
  reading validation, record text, UTF-8 decoding).
- ``streamlens.sources``    table, file-folder and message-source readers.
- ``streamlens.operators``  batch operators (one row per input row, windows,
  aggregates, routing, upserts).
- ``streamlens.streaming``  Structured Streaming jobs and stateful operators.
- ``streamlens.plans``      end-to-end batch jobs over a folder of tables.
"""

__version__ = "0.1.0"
