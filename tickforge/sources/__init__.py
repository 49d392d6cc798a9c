"""Table schemas, payload decoders, keyed storage and sinks."""
