"""Table schemas, batch readers and sinks."""
