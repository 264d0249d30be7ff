"""Table schemas, readers, incremental scans and sinks."""
