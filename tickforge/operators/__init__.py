"""DataFrame operators: dedup, candles, joins, indicators, audits and checks."""
