"""Table schemas, readers, the uploaded-CSV line parser and sinks."""
