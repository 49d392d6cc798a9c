"""tickforge: hourly crypto-price analytics on Spark.

The package decodes landed exchange and FX payloads, keeps the tracked coin
universe, loads hourly candles and daily USD to NGN rates incrementally, and
publishes price-history and signal marts with data-quality checks. Every
operator is a function from DataFrames (or Columns) to a DataFrame, so the
whole job is one Catalyst plan per output table.

Layout:

- ``functions``: scalar Column helpers (epoch conversions, number parsing, ...).
- ``sources``: table schemas, payload decoders, keyed storage and sinks.
- ``operators``: dedup, candles, joins, indicators, audits and checks.
- ``plans``: the staged models, marts and the loader, composed from operators.
- ``streaming``: Structured Streaming ingest of pages and trades.
- ``jobs``: one function per published query, taking ``(spark, tables_dir)``.
"""

__all__ = ["jobs"]
