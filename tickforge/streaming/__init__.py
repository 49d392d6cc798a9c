"""Structured Streaming jobs: candle-page ingest and hourly candles from trades."""
